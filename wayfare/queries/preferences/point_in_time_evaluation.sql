WITH bought AS (
    SELECT order_id, user_id, dep, arr, min(create_time) AS moment
    FROM {{details_with_airports}}
    WHERE paid AND user_id <> '0' AND dep IS NOT NULL AND arr IS NOT NULL
        AND create_time IS NOT NULL
    GROUP BY ALL
), standings AS (
    SELECT b.order_id, b.user_id, b.dep, b.arr, s.dep = b.dep AND s.arr = b.arr AS is_bought,
        sum(weight) AS rate,
        row_number() OVER (
            PARTITION BY b.order_id, b.user_id, b.dep, b.arr
            ORDER BY sum(weight) DESC, s.dep, s.arr)::INT AS rk
    FROM bought AS b
    JOIN {{routed_searches}} AS s ON s.userid = b.user_id AND s.search_time < b.moment
    JOIN {{decay_weights}} ON age = moment::DATE - search_time::DATE
    GROUP BY b.order_id, b.user_id, b.dep, b.arr, s.dep, s.arr
)
SELECT order_id, user_id, dep, arr, rk, rate::DOUBLE AS rate, coalesce(rk <= 5, false) AS hit
FROM bought LEFT JOIN (SELECT * FROM standings WHERE is_bought) USING (order_id, user_id, dep, arr)
