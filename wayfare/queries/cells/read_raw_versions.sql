SELECT *, row_number() OVER (PARTITION BY rowkey ORDER BY family, qualifier, ts DESC) AS cell_no
FROM (
    SELECT * FROM {{cell_versions}} WHERE ts >= 1733011200000 AND ts < 1734220800000
    QUALIFY row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC) <= 3
)
