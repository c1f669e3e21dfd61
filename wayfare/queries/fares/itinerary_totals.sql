-- The total of every itinerary whose legs all have a price.
WITH legs AS (
    SELECT line_id, itinerary_no, list_min(list_transform(json_extract_string(leg, '$.cs[*].fp'),
        lambda fp: TRY_CAST(regexp_extract(fp, '^[0-9]{1,9}$') AS INT))) AS price
    FROM {{fare_legs}}
)
SELECT line_id, sum(price)::BIGINT AS total FROM legs
GROUP BY line_id, itinerary_no HAVING count(price) = count(*)
