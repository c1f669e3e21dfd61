WITH marked AS (
    SELECT *, search_time > lag(search_time) OVER (
        PARTITION BY userid ORDER BY search_time, log_id) + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM {{log_with_airports}} WHERE userid <> '0'
        AND search_time IS NOT NULL)
)
SELECT userid, min(search_time) AS session_start, max(search_time) AS session_end,
    count(*) AS searches, last(dep ORDER BY search_time, log_id) AS dep,
    last(arr ORDER BY search_time, log_id) AS arr
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userid ORDER BY search_time, log_id)
        AS number
    FROM marked
) GROUP BY userid, number
