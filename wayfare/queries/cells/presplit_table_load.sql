SELECT dense_rank() OVER (ORDER BY min(rowkey))::INT AS region_no,
    min(rowkey) AS min_key, max(rowkey) AS max_key,
    count(DISTINCT rowkey) AS row_keys, count(*) AS cells
FROM {{cell_versions}} JOIN {{numbered_row_keys}} USING (rowkey)
GROUP BY len(list_filter(range(1, 8), lambda i: i * total // 8 <= below))
