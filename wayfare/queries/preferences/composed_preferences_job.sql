SELECT userid, rk, dep, arr, depdate, cabin, rate::DOUBLE AS rate
FROM {{composed_routes}} WHERE rk <= 5
