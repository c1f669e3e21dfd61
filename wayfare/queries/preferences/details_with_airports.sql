-- Order details with city codes resolved, and whether their order was ever paid.
SELECT o.*, coalesce(d.airport, dep_code) AS dep, coalesce(a.airport, arr_code) AS arr,
    order_id IN (
        SELECT order_id FROM air_orders
        WHERE orderstatue IN ('5', '52', '53', '71', '73', '74', '75')) AS paid
FROM air_order_details AS o
LEFT JOIN {{city_airports}} AS d ON d.city = dep_code
LEFT JOIN {{city_airports}} AS a ON a.city = arr_code
