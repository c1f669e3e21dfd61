SELECT order_id, dep, arr, b.da,
    arg_max(price, quoted_at) FILTER (quoted_at <= moment) AS price,
    min(price) FILTER (quoted_at > moment) AS later_low
FROM (
    SELECT order_id, dep, arr, dep_time::DATE AS da, min(create_time) AS moment
    FROM {{details_with_airports}}
    WHERE dep IS NOT NULL AND arr IS NOT NULL AND dep_time IS NOT NULL AND create_time IS NOT NULL
    GROUP BY ALL
) AS b
LEFT JOIN (SELECT *, search_day + to_hours(search_hour) AS quoted_at FROM {{fare_quotes}}) AS q
    ON q.dc = dep AND q.ac = arr AND q.da = b.da
GROUP BY ALL
