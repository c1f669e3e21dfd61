SELECT dt, CASE
    WHEN coalesce(userid, '') = '' THEN 'no_user'
    WHEN userid = '0' THEN 'guest'
    WHEN (searchid = 'NULL' OR usecache = 1) IS NOT TRUE THEN 'follow_up'
    WHEN TRY_CAST(pdate AS DATE) IS NULL
        OR NOT regexp_full_match(pdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'bad_date'
    WHEN pdate < dt THEN 'past_date'
    WHEN regexp_full_match(dep, '[A-Z]{3}') AND regexp_full_match(arr, '[A-Z]{3}') AND dep <> arr
        THEN 'ok'
    ELSE 'bad_route'
END AS verdict, count(*) AS row_count, count(DISTINCT log_id) AS searches
FROM {{log_with_airports}} GROUP BY ALL
