WITH fresh AS (SELECT rowkey, value FROM {{preference_cells_load}} WHERE qualifier = 'data')
SELECT rowkey AS userid, value AS data, DATE '2024-12-20' AS written_on FROM fresh
UNION ALL
SELECT * FROM pref_store WHERE userid NOT IN (SELECT rowkey FROM fresh)
