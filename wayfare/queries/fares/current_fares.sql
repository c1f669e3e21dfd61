-- The latest quote of every flight.
SELECT * FROM {{fare_quotes}}
QUALIFY row_number() OVER (PARTITION BY dc, ac, da ORDER BY search_day DESC, search_hour DESC) = 1
