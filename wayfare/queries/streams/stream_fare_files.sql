WITH cells AS (
    SELECT search_day, search_hour, kind, dc || ac AS route, da, count(*) AS lines,
        strlen(arg_max(dl::VARCHAR, line_id)) AS bytes
    FROM {{valid_fare_lines}} GROUP BY ALL
), files AS (
    SELECT search_day, search_hour, kind, kind IN ('zhifei', 'zhongzhuan') AS accepted,
        count(*) AS line_count
    FROM {{judged_fare_lines}} GROUP BY ALL
)
SELECT search_day, search_hour, kind, accepted, line_count,
    coalesce(sum(lines), 0)::BIGINT AS written,
    if(accepted, line_count - written, 0) AS quarantined,
    count(*) FILTER (year(da) = year(search_day)) AS cells_this_year,
    count(*) FILTER (year(da) <> year(search_day)) AS cells_next_year,
    coalesce(sum(bytes), 0)::BIGINT AS value_bytes
FROM files LEFT JOIN cells USING (search_day, search_hour, kind)
GROUP BY search_day, search_hour, kind, accepted, line_count
