SELECT userid, dep, arr, count(*) AS tickets, rk
FROM {{ticket_routes}} LEFT JOIN {{composed_preferences_job}} USING (userid, dep, arr)
GROUP BY ALL
