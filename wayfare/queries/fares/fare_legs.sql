-- Every leg of every valid line.
SELECT * EXCLUDE (legs), unnest(legs) AS leg, generate_subscripts(legs, 1)::INT AS leg_no
FROM (
    SELECT * EXCLUDE (itineraries), json_extract(unnest(itineraries), '$[*]') AS legs,
        generate_subscripts(itineraries, 1)::INT AS itinerary_no
    FROM (
        SELECT line_id, dc, ac, da, json_extract(dl, '$[*]') AS itineraries
        FROM {{valid_fare_lines}}
    )
)
