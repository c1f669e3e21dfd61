SELECT count(DISTINCT rowkey) AS row_count,
    count(DISTINCT (rowkey, family, qualifier)) AS column_count,
    count(DISTINCT (rowkey, family, qualifier, ts)) AS version_count,
    count(*) AS cell_count, coalesce(sum(strlen(value)), 0)::BIGINT AS value_bytes,
    coalesce(max(row_cells), 0) AS max_row_cells
FROM (SELECT *, count(*) OVER (PARTITION BY rowkey) AS row_cells FROM cell_store)
