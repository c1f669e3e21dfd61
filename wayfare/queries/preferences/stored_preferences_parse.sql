SELECT userid, pos, ok, good[1] AS dep, good[2] AS arr, good[3] AS depdate, good[4] AS cabin,
    good[5]::DOUBLE AS rate
FROM (SELECT *, CASE WHEN ok THEN fields END AS good FROM {{stored_entries}})
