-- Every route that a user has searched on the run day.
SELECT userid, dep, arr,
    list(depdate ORDER BY depdate NULLS LAST)[count(depdate) // 2 + 1] AS depdate,
    first(cabin ORDER BY rowkey DESC) AS cabin, count(*) AS searches,
    row_number() OVER (
        PARTITION BY userid ORDER BY count(*) DESC, dep NULLS FIRST, arr NULLS FIRST)::INT AS rk
FROM {{load_current_day}} GROUP BY userid, dep, arr
