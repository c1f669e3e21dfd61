SELECT user_id, rowkey, dep, arr, depdate, searchcabincode
FROM (SELECT DISTINCT user_id FROM air_order_details)
JOIN live_searches ON rowkey >= user_id || '_1220' AND rowkey < user_id || '_1221'
