SELECT run_day, userid,
    row_number() OVER (
        PARTITION BY run_day, userid
        ORDER BY sum(weight) DESC, dep NULLS FIRST, arr NULLS FIRST)::INT AS rk,
    dep, arr,
    list(pdate ORDER BY pdate)[count(*) // 2 + 1] AS depdate,
    first(searchcabincode ORDER BY log_id DESC) AS cabin,
    sum(weight)::DOUBLE AS rate
FROM (SELECT *, DATE '2024-12-14' + unnest(range(7))::INT AS run_day FROM {{log_with_airports}})
JOIN {{decay_weights}} ON age = run_day - dt::DATE
WHERE age > 0 AND (searchid = 'NULL' OR usecache = 1) AND userid <> '0'
    AND pdate >= run_day::VARCHAR
GROUP BY run_day, userid, dep, arr
QUALIFY rk <= 6
