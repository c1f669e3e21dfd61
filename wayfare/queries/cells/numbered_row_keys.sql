-- The distinct row keys with their zero-based position and their number.
SELECT rowkey, row_number() OVER (ORDER BY rowkey) - 1 AS below, count(*) OVER () AS total
FROM (SELECT DISTINCT rowkey FROM cell_store)
