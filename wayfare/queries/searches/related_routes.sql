WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY dep, arr) AS size
    FROM (SELECT DISTINCT userid, dep, arr FROM {{routed_searches}} WHERE userid <> '0')
), pairs AS (
    SELECT a.dep, a.arr, b.dep AS other_dep, b.arr AS other_arr, count(*) AS shared,
        count(*) / (any_value(a.size + b.size) - count(*)) AS jaccard
    FROM audiences AS a JOIN audiences AS b ON a.userid = b.userid
        AND (a.dep, a.arr) <> (b.dep, b.arr)
    GROUP BY a.dep, a.arr, b.dep, b.arr HAVING count(*) >= 2
)
SELECT dep, arr,
    row_number() OVER (PARTITION BY dep, arr ORDER BY jaccard DESC, other_dep, other_arr)::INT
        AS rk,
    other_dep, other_arr, shared, jaccard
FROM pairs QUALIFY rk <= 5
