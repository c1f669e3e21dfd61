SELECT line_id, itinerary_no, leg_no, offer_no, dc, ac, da,
    leg ->> '$.airc' AS airc, leg ->> '$.no' AS flight_no,
    leg ->> '$.sc' AS sc, leg ->> '$.ec' AS ec, leg ->> '$.st' AS st, offer ->> '$.cw' AS cw,
    TRY_CAST(regexp_extract(offer ->> '$.fp', '^[0-9]{1,9}$') AS INT) AS fp,
    TRY_CAST(regexp_extract(offer ->> '$.tn', '^[0-9]{1,9}$') AS INT) AS tn,
    TRY_CAST(regexp_extract(offer ->> '$.dis', '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS dis
FROM (
    SELECT *, unnest(offers) AS offer, generate_subscripts(offers, 1)::INT AS offer_no
    FROM (SELECT *, json_extract(leg, '$.cs[*]') AS offers FROM {{fare_legs}})
)
