-- Stored and today's routes side by side, ranked by their joint rate.
SELECT *, row_number() OVER (
    PARTITION BY userid ORDER BY rate DESC, dep NULLS FIRST, arr NULLS FIRST)::INT AS rk
FROM (
    SELECT coalesce(s.userid, t.userid) AS userid,
        coalesce(s.dep, t.dep) AS dep, coalesce(s.arr, t.arr) AS arr,
        greatest(s.depdate, t.depdate) AS depdate,
        if(t.userid IS NULL, s.cabin, t.cabin) AS cabin,
        coalesce(t.searches, 0) AS searches,
        coalesce(s.rate, 0) + coalesce(t.searches, 0) AS rate
    FROM {{stored_routes}} AS s FULL JOIN {{todays_routes}} AS t
        ON s.userid = t.userid AND s.dep IS NOT DISTINCT FROM t.dep
            AND s.arr IS NOT DISTINCT FROM t.arr
)
