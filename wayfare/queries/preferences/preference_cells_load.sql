SELECT * FROM (
    SELECT userid AS rowkey,
        arg_min(dep, rk) AS dep, arg_min(arr, rk) AS arr, arg_min(depdate, rk) AS depdate,
        arg_min(cabin, rk) AS cabin, arg_min(rate, rk) AS rate,
        string_agg('(' || concat_ws(',', dep, arr, depdate, cabin, rate) || ')', '#'
            ORDER BY rk DESC) AS data,
        '[' || string_agg(
            printf($${'dep':'%s','arr':'%s','date':'%s','cabin':'%s','rate':%s}$$,
                dep, arr, depdate, cabin, rate), ',' ORDER BY rk DESC) || ']' AS offline
    FROM {{printed_top_routes}} GROUP BY userid
) UNPIVOT (value FOR qualifier IN (dep, arr, depdate, cabin, rate, data, offline))
