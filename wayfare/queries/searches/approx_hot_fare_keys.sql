SELECT dep, arr, pdate, count(*) AS searches
FROM {{log_with_airports}} WHERE dep IS NOT NULL AND arr IS NOT NULL AND pdate IS NOT NULL
GROUP BY dep, arr, pdate
QUALIFY count(*) * 5000 >= sum(count(*)) OVER ()
