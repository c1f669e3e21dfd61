SELECT order_id, orderstatue, user_id, dep_code, arr_code, dep_time, cabin, create_time
FROM air_order_details AS d JOIN air_orders AS o USING (order_id)
WHERE orderstatue IN ('5', '52', '53', '71', '73', '74', '75')
    AND d.dt >= '2024-12-19' AND o.dt >= '2024-12-19' AND dep_time >= TIMESTAMP '2024-12-20'
