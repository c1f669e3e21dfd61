SELECT table_year, wide_key || lead_label AS rowkey, kind AS qualifier, search_hour::BIGINT AS ts,
    arg_max(dl::VARCHAR, line_id) AS value
FROM {{valid_fare_lines}} GROUP BY table_year, rowkey, qualifier, ts
QUALIFY row_number() OVER (PARTITION BY table_year, rowkey, qualifier ORDER BY ts DESC) <= 24
