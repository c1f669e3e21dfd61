-- Every fare line with its members and its verdict.
SELECT * EXCLUDE (document), CASE
    WHEN kind NOT IN ('zhifei', 'zhongzhuan') THEN 'bad_kind'
    WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN dc IS NULL OR ac IS NULL THEN 'bad_route'
    WHEN da IS NULL THEN 'bad_date'
    WHEN json_type(dl) IS DISTINCT FROM 'ARRAY' THEN 'bad_list'
    WHEN json_array_length(dl) = 0 THEN 'no_flights'
    WHEN da < search_day THEN 'departed'
    ELSE 'ok'
END AS verdict
FROM (
    SELECT line_id, search_day, search_hour, trim(kind, ' ') AS kind,
        if(json_valid(line), line, NULL) AS document,
        if(json_type(document, '$.dc') = 'VARCHAR', document ->> '$.dc', NULL) AS dc,
        if(json_type(document, '$.ac') = 'VARCHAR', document ->> '$.ac', NULL) AS ac,
        if(regexp_full_match(document ->> '$.da', '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
            TRY_CAST(document ->> '$.da' AS DATE), NULL) AS da,
        json_extract(document, '$.dl') AS dl
    FROM fare_lines
)
