WITH served AS (
    SELECT userid, dep, arr, true AS kept
    FROM (
        SELECT userid, dep, arr, rate FROM {{exact_route_scores}} WHERE rk <= 6
        UNION ALL
        SELECT userid, dep, arr, 1 FROM {{load_current_day}}
    )
    GROUP BY userid, dep, arr
    QUALIFY row_number() OVER (
        PARTITION BY userid ORDER BY sum(rate) DESC, dep NULLS FIRST, arr NULLS FIRST) <= 5
)
SELECT t.userid, (SELECT count(*) FROM served AS s WHERE s.userid = t.userid)::INT AS routes,
    count(*)::INT AS ticketsize, count(kept)::INT AS num
FROM {{ticket_routes}} AS t LEFT JOIN served USING (userid, dep, arr)
GROUP BY t.userid
