SELECT scode, ecode, da,
    left(md5(scode || ecode), 3) || scode || ecode || strftime(da, '%m%d') AS rowkey,
    count(kind) AS snapshots, max(search_day) AS last_search_day
FROM (SELECT *, DATE '2024-12-21' + unnest(range(30))::INT AS da FROM {{known_routes}})
LEFT JOIN (
    SELECT DISTINCT dc AS scode, ac AS ecode, da, kind, search_day, search_hour
    FROM {{valid_fare_lines}}
) USING (scode, ecode, da)
GROUP BY scode, ecode, da
