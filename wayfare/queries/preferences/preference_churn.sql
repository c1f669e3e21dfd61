WITH tonight AS (
    SELECT userid, rk, translate(dep, '()', '') AS dep, translate(arr, '()', '') AS arr,
        NOT regexp_matches(dep || arr || depdate || cabin, '[,#]') AS storable
    FROM {{printed_top_routes}}
), stored AS (SELECT userid, dep, arr, true AS known FROM {{stored_routes}})
SELECT userid,
    count(DISTINCT (dep, arr)) FILTER (storable AND known) AS kept,
    count(DISTINCT (dep, arr)) FILTER (storable) - kept AS entered,
    (SELECT count(*) FROM stored WHERE stored.userid = tonight.userid) - kept AS dropped,
    coalesce(arg_min(known IS NULL, rk) FILTER (storable), false) AS new_best,
    count(*) FILTER (NOT storable) AS unstorable
FROM tonight LEFT JOIN stored USING (userid, dep, arr)
GROUP BY userid
