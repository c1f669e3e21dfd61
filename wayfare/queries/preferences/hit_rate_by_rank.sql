SELECT k::INT AS k, count(userid) AS tickets, count(*) FILTER (rk <= k) AS hits,
    count(DISTINCT userid) AS users, count(DISTINCT userid) FILTER (rk <= k) AS users_hit,
    hits / nullif(tickets, 0) AS hit_rate
FROM range(1, 6) AS t (k)
LEFT JOIN (
    SELECT * FROM {{ticket_routes}} LEFT JOIN {{composed_routes}} USING (userid, dep, arr)
) ON true
GROUP BY t.k
