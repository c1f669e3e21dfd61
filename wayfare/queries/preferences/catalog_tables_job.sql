SELECT userid, dep, arr, rate, coalesce(ticketsize, 0) AS ticketsize, coalesce(num, 0) AS num
FROM {{best_route_table}} FULL JOIN {{daily_run}} USING (userid)
