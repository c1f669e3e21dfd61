SELECT rowkey,
    max(value) FILTER (family = 'basic' AND qualifier = 'dep') AS dep,
    max(value) FILTER (family = 'basic' AND qualifier = 'arr') AS arr,
    max(value) FILTER (family = 'basic' AND qualifier = 'rate') AS rate,
    count(*) OVER () AS total_rows
FROM {{newest_cells}} GROUP BY rowkey
