SELECT order_id, user_id,
    arg_max(value, (ts, seq)) FILTER (qualifier = 'dep') AS dep,
    arg_max(value, (ts, seq)) FILTER (qualifier = 'arr') AS arr,
    arg_max(value, (ts, seq)) FILTER (qualifier = 'cabin') AS cabin
FROM (
    SELECT order_id, user_id, epoch_us(min(create_time)) // 1000 AS moment
    FROM air_order_details WHERE user_id IS NOT NULL AND create_time IS NOT NULL GROUP BY ALL
) LEFT JOIN cell_store ON rowkey = user_id AND family = 'basic' AND ts <= moment
GROUP BY ALL
