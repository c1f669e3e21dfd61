WITH sized AS (
    SELECT (SELECT max(start_key) FROM cell_regions WHERE start_key <= rowkey) AS start_key, *
    FROM (
        SELECT rowkey, count(*) AS n, sum(strlen(rowkey || family || qualifier || value)) AS size
        FROM cell_store GROUP BY rowkey
    )
)
SELECT start_key, region_name, coalesce(sum(n), 0)::BIGINT AS cells, count(rowkey) AS row_keys,
    coalesce(sum(size), 0)::BIGINT AS bytes, coalesce(sum(n) / sum(sum(n)) OVER (), 0) AS share,
    first(rowkey ORDER BY n DESC, rowkey) AS top_rowkey, coalesce(max(n), 0) AS top_cells
FROM cell_regions LEFT JOIN sized USING (start_key)
GROUP BY start_key, region_name
