WITH served AS (SELECT * FROM {{composed_preferences_job}})
SELECT userid, num, ticketsize, tickets, coalesce(predicted, []) AS predicted
FROM (
    SELECT userid, count(rk)::INT AS num, count(*)::INT AS ticketsize,
        list({'dep': dep, 'arr': arr} ORDER BY dep NULLS FIRST, arr NULLS FIRST) AS tickets
    FROM {{ticket_routes}} LEFT JOIN served USING (userid, dep, arr) GROUP BY userid
) LEFT JOIN (
    SELECT userid, list({'dep': dep, 'arr': arr} ORDER BY rk) AS predicted FROM served
        GROUP BY userid
) USING (userid)
