SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC)::INT
    AS version_no
FROM {{cell_versions}} QUALIFY version_no <= 24
