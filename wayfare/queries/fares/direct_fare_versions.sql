-- The direct line loaded last for every key, lead time and hour.
SELECT wide_key, lead_label, search_hour::BIGINT AS ts, arg_max(dl::VARCHAR, line_id) AS value
FROM {{valid_fare_lines}} WHERE kind = 'zhifei' GROUP BY ALL
