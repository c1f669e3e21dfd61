SELECT rowkey, family, qualifier, ts, arg_max(value, (is_put, seq, entry_no)) AS value
FROM (
    SELECT *, 0 AS is_put, 0 AS entry_no FROM {{apply_delete_requests}}
    UNION ALL BY NAME
    SELECT *, 1 AS is_put FROM {{surviving_puts}}
) GROUP BY ALL
