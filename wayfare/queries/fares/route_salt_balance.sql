SELECT left(md5(codes), 3) AS salt, count(*) FILTER (NOT is_line) AS routes,
    count(*) FILTER (is_line) AS line_count, count(*) FILTER (NOT known) AS unknown_lines
FROM (
    SELECT scode || ecode AS codes, false AS is_line, true AS known FROM {{known_routes}}
    UNION ALL
    SELECT dc || ac, true, scode IS NOT NULL
    FROM {{valid_fare_lines}} LEFT JOIN {{known_routes}} ON scode = dc AND ecode = ac
) GROUP BY salt
