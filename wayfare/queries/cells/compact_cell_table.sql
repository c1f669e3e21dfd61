SELECT (SELECT coalesce(max(start_key), '') FROM cell_regions WHERE start_key <= rowkey)
    AS start_key, *
FROM (
    SELECT rowkey, family, qualifier, ts, arg_max(value, seq) AS value
    FROM {{apply_delete_requests}} GROUP BY rowkey, family, qualifier, ts
    QUALIFY row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC) <= 24
)
