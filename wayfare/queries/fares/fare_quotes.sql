-- The price loaded last for every flight and crawl hour.
SELECT dc, ac, da, search_day, search_hour, arg_max(price, line_id) AS price
FROM {{priced_fare_lines}} GROUP BY ALL
