SELECT *, lag(price) OVER (PARTITION BY dc, ac, da ORDER BY search_day, search_hour)
    AS previous_price
FROM {{fare_quotes}}
QUALIFY price < previous_price AND price <= 0.9 * previous_price
