SELECT userid, dep, arr, searches, rate::DOUBLE AS rate, last_dt, cabin
FROM {{exact_route_scores}} WHERE dep IS NOT NULL AND arr IS NOT NULL
