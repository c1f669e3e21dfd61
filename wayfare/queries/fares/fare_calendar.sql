SELECT dc, ac, da, price, search_day, search_hour, lowest_price, quotes,
    price = min(price) OVER (PARTITION BY dc, ac) AS cheapest_day
FROM {{current_fares}}
JOIN (SELECT dc, ac, da, min(price) AS lowest_price, count(*) AS quotes FROM {{fare_quotes}}
    GROUP BY ALL)
    USING (dc, ac, da)
WHERE da >= DATE '2024-12-20'
