SELECT (SELECT coalesce(max(start_key), '') FROM cell_regions WHERE start_key <= rowkey)
    AS start_key, *
FROM (
    SELECT rowkey, family, qualifier, ts, arg_max(value, seq) AS value
    FROM {{positional_puts}} GROUP BY ALL
)
