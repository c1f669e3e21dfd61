WITH routes AS (
    SELECT 'curday' AS side, userid, rk, dep, arr, depdate, cabin, searches || '.0' AS rate
    FROM {{todays_routes}}
    UNION ALL
    SELECT 'compose', userid, rk, dep, arr, depdate, cabin,
        regexp_replace(rtrim(rate::VARCHAR, '0'), '\.$', '.0')
    FROM {{composed_routes}}
), lists AS (
    SELECT side, userid, '[' || string_agg(
        printf($${'dep':'%s','arr':'%s','date':'%s','cabin':'%s','rate':%s}$$,
            coalesce(dep, 'null'), coalesce(arr, 'null'), coalesce(depdate, 'null'),
            coalesce(cabin, 'null'), rate), ',' ORDER BY rk DESC) || ']' AS printed
    FROM routes WHERE rk <= 5 GROUP BY side, userid
)
SELECT u.userid,
    printf($${'curday':%s,'compose':%s}$$, coalesce(t.printed, 'null'), coalesce(c.printed, 'null'))
        AS response
FROM (SELECT userid FROM pref_store UNION SELECT userid FROM lists) AS u
LEFT JOIN lists AS t ON t.userid = u.userid AND t.side = 'curday'
LEFT JOIN lists AS c ON c.userid = u.userid AND c.side = 'compose'
