SELECT DISTINCT scode, ecode FROM flight_routes WHERE scode IS NOT NULL AND ecode IS NOT NULL
