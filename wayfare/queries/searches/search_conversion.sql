SELECT s.dep, s.arr, count(DISTINCT userid) AS searchers, count(DISTINCT user_id) AS buyers,
    buyers / searchers AS conversion
FROM {{routed_searches}} AS s
LEFT JOIN {{details_with_airports}} AS d
    ON paid AND user_id = userid AND d.dep = s.dep AND d.arr = s.arr
    AND create_time BETWEEN search_time AND search_time + INTERVAL 72 HOUR
WHERE userid <> '0' AND search_time >= TIMESTAMP '2024-12-13'
GROUP BY s.dep, s.arr
