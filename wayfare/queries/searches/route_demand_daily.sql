WITH daily AS (
    SELECT search_time::DATE AS search_day, dep, arr, count(*) AS searches,
        count(DISTINCT userid) FILTER (userid <> '0') AS users
    FROM {{routed_searches}} WHERE search_time IS NOT NULL GROUP BY ALL
)
SELECT d.*, d.searches - coalesce(p.searches, 0) AS change,
    rank() OVER (PARTITION BY d.search_day ORDER BY d.searches DESC)::INT AS day_rank
FROM daily AS d
LEFT JOIN daily AS p ON p.search_day = d.search_day - 1 AND p.dep = d.dep AND p.arr = d.arr
