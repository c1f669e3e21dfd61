SELECT * FROM {{newest_cells}}
WHERE family = 'basic' AND qualifier IN ('dep', 'arr', 'rate')
    OR family = 'meta' AND qualifier IN ('lang', 'device')
