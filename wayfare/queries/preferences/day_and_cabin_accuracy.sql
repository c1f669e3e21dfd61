SELECT rk, count(*) AS tickets, count(*) FILTER (days_off = 0) AS same_day,
    count(*) FILTER (days_off <= 3) AS near_day, count(*) FILTER (in_cabin) AS same_cabin
FROM (
    SELECT rk, t.cabin = s.cabin AS in_cabin, abs(dep_time::DATE
        - TRY_CAST(regexp_extract(depdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)) AS days_off
    FROM {{ticket_routes}} AS t JOIN {{composed_preferences_job}} AS s USING (userid, dep, arr)
) GROUP BY rk
