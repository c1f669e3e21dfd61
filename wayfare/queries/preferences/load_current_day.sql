SELECT rowkey, split_part(rowkey, '_', 1) AS userid, coalesce(d.airport, dep) AS dep,
    coalesce(a.airport, arr) AS arr, depdate, searchcabincode AS cabin
FROM live_searches
LEFT JOIN {{city_airports}} AS d ON d.city = dep
LEFT JOIN {{city_airports}} AS a ON a.city = arr
WHERE regexp_matches(rowkey, '^[^_]*_1220')
