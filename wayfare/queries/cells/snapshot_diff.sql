SELECT rowkey, family, qualifier, if(a.ts IS NULL, 'removed', 'uncovered') AS change,
    b.ts AS old_ts, b.value AS old_value, a.ts AS new_ts, a.value AS new_value
FROM {{newest_cells}} AS b
LEFT JOIN (
    SELECT rowkey, family, qualifier, max(ts) AS ts, arg_max(value, (ts, seq)) AS value
    FROM {{apply_delete_requests}} GROUP BY ALL
) AS a USING (rowkey, family, qualifier)
WHERE a.ts IS DISTINCT FROM b.ts
