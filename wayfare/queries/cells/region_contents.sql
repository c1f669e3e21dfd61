-- What a bulk load of cell_store puts into each region and family, in however many files.
SELECT start_key, family, count(*) AS cells, count(DISTINCT rowkey) AS row_keys,
    min(rowkey) AS min_key, max(rowkey) AS max_key
FROM (
    SELECT *,
        (SELECT coalesce(max(start_key), '') FROM cell_regions WHERE start_key <= rowkey)
            AS start_key
    FROM {{cell_versions}}
) GROUP BY ALL
