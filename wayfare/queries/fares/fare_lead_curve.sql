SELECT dc, ac, (da - search_day)::INT AS lead_days, count(*) AS quotes, min(price) AS min_price,
    list(price ORDER BY price)[count(*) // 2 + 1] AS median_price, avg(price) AS mean_price,
    avg(price) / nullif(any_value(route_mean), 0) AS price_index
FROM (
    SELECT *, avg(price) OVER (PARTITION BY dc, ac) AS route_mean
    FROM {{fare_quotes}} WHERE da >= search_day
) GROUP BY dc, ac, lead_days
