WITH cells AS (SELECT * FROM {{newest_cells}})
SELECT rowkey, qualifier, ts, value FROM cells
WHERE family = 'basic' AND rowkey IN (
    SELECT rowkey FROM cells
    WHERE family = 'basic' AND qualifier = 'cabin' AND value IN ('C', 'F')
        OR family = 'meta' AND qualifier = 'vip' AND value = 'true')
