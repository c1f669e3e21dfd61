SELECT dep, arr, depdate, count(*) AS searches, count(DISTINCT userid) AS users, last_priced
FROM {{load_current_day}}
LEFT JOIN (SELECT dc, ac, da, max(search_day) AS last_priced FROM {{fare_quotes}} GROUP BY ALL)
    ON dep = dc AND arr = ac AND depdate = da::VARCHAR
WHERE TRY_CAST(regexp_extract(depdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) >= DATE '2024-12-20'
    AND dep IS NOT NULL AND arr IS NOT NULL AND (last_priced >= DATE '2024-12-20') IS NOT TRUE
GROUP BY ALL
