SELECT userid, rk, dep, arr, searches, rate::DOUBLE AS rate
FROM {{composed_routes}} WHERE rk <= 5 AND userid IN (SELECT userid FROM {{load_current_day}})
