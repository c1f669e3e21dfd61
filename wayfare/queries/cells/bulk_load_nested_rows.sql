SELECT (SELECT coalesce(max(start_key), '') FROM cell_regions WHERE start_key <= rowkey)
    AS start_key,
    rowkey, family, qualifier, ts, value
FROM {{put_nested_rows}} WHERE status = 'written'
