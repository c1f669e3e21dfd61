SELECT log_id, userid, dep, arr, pdate AS depdate, searchcabincode AS cabin, dt
FROM {{log_with_airports}}
WHERE dt BETWEEN '2024-12-05' AND '2024-12-19'
    AND (searchid = 'NULL' OR usecache = 1) AND userid <> '0' AND pdate >= '2024-12-20'
