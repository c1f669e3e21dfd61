SELECT search_day, search_hour, verdict, count(*) AS line_count, min(line_id) AS first_line_id
FROM {{judged_fare_lines}} GROUP BY ALL
