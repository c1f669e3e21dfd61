SELECT DISTINCT log_id, userid || '_' || strftime(search_time, '%m%d%H%M%S') || log_id AS rowkey,
    userid, dep, arr, pdate AS depdate, searchcabincode
FROM search_log WHERE userid <> '' AND search_time IS NOT NULL
