-- Every user's routes with their exact rate and rank on the run day.
SELECT userid, dep, arr,
    list(depdate ORDER BY depdate)[count(*) // 2 + 1] AS depdate,
    first(cabin ORDER BY log_id DESC) AS cabin,
    sum(weight) AS rate, count(*) AS searches, max(dt) AS last_dt,
    row_number() OVER (
        PARTITION BY userid ORDER BY sum(weight) DESC, dep NULLS FIRST, arr NULLS FIRST)::INT AS rk
FROM {{load_search_log}} JOIN {{decay_weights}} ON age = DATE '2024-12-20' - dt::DATE
GROUP BY userid, dep, arr
