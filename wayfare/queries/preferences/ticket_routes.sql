-- The buyer and the flight of every recently paid ticket.
SELECT user_id AS userid, coalesce(d.airport, dep_code) AS dep,
    coalesce(a.airport, arr_code) AS arr,
    dep_time, cabin
FROM {{load_paid_tickets}}
LEFT JOIN {{city_airports}} AS d ON d.city = dep_code
LEFT JOIN {{city_airports}} AS a ON a.city = arr_code
WHERE user_id IS NOT NULL
