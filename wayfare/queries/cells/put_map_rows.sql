SELECT rowkey, qualifier, ts, value
FROM (
    SELECT *, 0 AS is_put FROM cell_store WHERE family = 'meta'
    UNION ALL BY NAME
    SELECT *, 1 AS is_put FROM {{attribute_puts}}
)
QUALIFY row_number() OVER (
    PARTITION BY rowkey, qualifier ORDER BY ts DESC, is_put DESC, seq DESC, entry_no DESC) = 1
