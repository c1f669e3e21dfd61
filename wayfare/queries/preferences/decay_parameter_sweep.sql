WITH grid AS (
    SELECT *, unnest([3, 7, 15]) AS window_days
    FROM (SELECT unnest([30, 50, 70, 90, 100]) AS decay_percent)
), weights AS (
    -- In units of 1e-15, which makes every weight a whole number.
    SELECT *, list_product(
        list_transform(range(15), lambda day: if(day < age, decay_percent // 10, 10)))::HUGEINT
            AS weight
    FROM (SELECT *, unnest(range(1, window_days + 1)) AS age FROM grid)
), ranked AS (
    SELECT decay_percent, window_days, userid, dep, arr,
        row_number() OVER (
            PARTITION BY decay_percent, window_days, userid
            ORDER BY sum(weight) DESC, dep NULLS FIRST, arr NULLS FIRST) AS rk
    FROM {{log_with_airports}} JOIN weights ON age = DATE '2024-12-19' - dt::DATE
    WHERE (searchid = 'NULL' OR usecache = 1) AND userid <> '0' AND pdate >= '2024-12-19'
    GROUP BY decay_percent, window_days, userid, dep, arr
)
SELECT decay_percent, window_days, count(userid) AS tickets,
    count(*) FILTER (rk = 1) AS hits_top1, count(*) FILTER (rk <= 5) AS hits_top5
FROM grid LEFT JOIN {{ticket_routes}} ON true
LEFT JOIN ranked USING (decay_percent, window_days, userid, dep, arr)
GROUP BY decay_percent, window_days
