-- The last readable entry of every stored route.
SELECT userid, fields[1] AS dep, fields[2] AS arr, fields[3] AS depdate, fields[4] AS cabin,
    round(TRY_CAST(fields[5] AS DECIMAL(38, 24)), 6) AS rate
FROM {{stored_entries}} WHERE ok
QUALIFY pos = max(pos) OVER (PARTITION BY userid, fields[1], fields[2])
