WITH texts AS (
    SELECT rowkey, map_from_entries(list((qualifier, value))) AS cell
    FROM {{newest_cells}}
    WHERE family = 'basic' AND qualifier IN ('rate', 'depdate')
        OR family = 'meta' AND qualifier IN ('visits', 'vip', 'profile')
    GROUP BY rowkey
)
SELECT rowkey,
    if(regexp_full_match(cell['rate'], '-?[0-9]+(\.[0-9]+)?'),
        TRY_CAST(cell['rate'] AS DOUBLE), NULL) AS rate,
    if(regexp_full_match(cell['depdate'], '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
        TRY_CAST(cell['depdate'] AS DATE), NULL) AS depdate,
    if(regexp_full_match(cell['visits'], '-?[0-9]+'), TRY_CAST(cell['visits'] AS INT), NULL)
        AS visits,
    CASE lower(cell['vip']) WHEN 'true' THEN true WHEN 'false' THEN false END AS vip,
    if(json_type(profile, '$.tier') IN ('BIGINT', 'UBIGINT'),
        TRY_CAST(profile ->> '$.tier' AS INT), NULL) AS tier,
    if(json_type(profile, '$.tags') = 'ARRAY'
            AND list_has_all(['VARCHAR'], json_type(profile, '$.tags[*]')),
        json_extract_string(profile, '$.tags[*]'), NULL) AS tags
FROM (SELECT *, if(json_valid(cell['profile']), cell['profile'], NULL) AS profile FROM texts)
