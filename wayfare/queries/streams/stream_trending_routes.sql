SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, dep, arr)::INT AS rk,
    dep, arr, count(*) AS searches
FROM (
    SELECT dep, arr, strftime(
        time_bucket(INTERVAL 30 MINUTE, search_time) - to_minutes(unnest([0, 30])),
        '%Y-%m-%d %H:%M') AS window_start
    FROM {{routed_searches}} WHERE search_time IS NOT NULL
)
GROUP BY window_start, dep, arr QUALIFY rk <= 10
