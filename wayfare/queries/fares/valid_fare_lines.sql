-- The loadable lines with the parts of their keys.
SELECT *, left(md5(dc || ac), 3) || dc || ac || strftime(da, '%m%d') AS wide_key,
    repeat('0', 3 - length((da - search_day)::VARCHAR)) || (da - search_day) AS lead_label,
    (year(search_day) + (year(da) <> year(search_day))::INT)::INT AS table_year
FROM {{judged_fare_lines}} WHERE verdict NOT LIKE 'bad%'
