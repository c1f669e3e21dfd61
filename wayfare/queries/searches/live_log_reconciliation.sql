SELECT userid, search_day, coalesce(l.n, 0) AS log_count, coalesce(o.n, 0) AS live_count
FROM (
    SELECT userid, search_time::DATE AS search_day, count(DISTINCT log_id) AS n
    FROM search_log
    WHERE userid <> '' AND search_day BETWEEN DATE '2024-12-18' AND DATE '2024-12-20' GROUP BY ALL
) AS l FULL JOIN (
    SELECT split_part(rowkey, '_', 1) AS userid,
        TRY_CAST('2024-12-' || split_part(rowkey, '_', 2)[3:4] AS DATE) AS search_day, count(*) AS n
    FROM live_searches WHERE regexp_matches(rowkey, '^[^_]*_12(18|19|20)') GROUP BY 1, 2
) AS o USING (userid, search_day)
WHERE log_count <> live_count
