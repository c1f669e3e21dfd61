SELECT dc, ac, da, search_day, len(prices)::INT AS versions,
    prices[1] AS first_price, prices[-1] AS last_price,
    list_min(prices) AS low_price, list_max(prices) AS high_price,
    crawl_hours[list_position(prices, list_min(prices))] AS low_hour,
    len(list_filter(range(1, len(prices)), lambda i: prices[i + 1] > prices[i]))::INT AS rises,
    len(list_filter(range(1, len(prices)), lambda i: prices[i + 1] < prices[i]))::INT AS drops
FROM (
    SELECT dc, ac, da, search_day, list(price ORDER BY search_hour) AS prices,
        list(search_hour ORDER BY search_hour) AS crawl_hours
    FROM {{fare_quotes}} GROUP BY ALL
)
