-- The six best routes per user, with every field as it is printed.
SELECT userid, rk, coalesce(dep, 'null') AS dep, coalesce(arr, 'null') AS arr, depdate,
    coalesce(cabin, 'null') AS cabin,
    regexp_replace(rtrim(round(rate, 6)::VARCHAR, '0'), '\.$', '.0') AS rate
FROM {{exact_route_scores}} WHERE rk <= 6
