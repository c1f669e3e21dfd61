WITH latest AS (
    SELECT dc, ac, da, kind, arg_max(line_id, (search_day, search_hour, line_id)) AS line_id
    FROM {{valid_fare_lines}} GROUP BY ALL
)
SELECT dc, ac, da, min(total) FILTER (kind = 'zhifei') AS direct_price,
    min(total) FILTER (kind = 'zhongzhuan') AS connecting_price,
    direct_price - connecting_price AS saving
FROM latest LEFT JOIN {{itinerary_totals}} USING (line_id) GROUP BY dc, ac, da
