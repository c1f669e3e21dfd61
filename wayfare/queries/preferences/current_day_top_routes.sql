SELECT userid, rk, dep, arr, depdate, cabin, searches::DOUBLE AS rate
FROM {{todays_routes}} WHERE rk <= 5
