SELECT line_id, search_day, search_hour, kind, dc, ac, da, dl::VARCHAR AS dl
FROM {{valid_fare_lines}}
