-- Every search that names both ends, once.
SELECT DISTINCT * FROM {{log_with_airports}} WHERE dep IS NOT NULL AND arr IS NOT NULL
