WITH requests AS (
    SELECT DISTINCT dep, arr, TRY_CAST(pdate AS DATE) AS da FROM {{routed_searches}}
    WHERE regexp_full_match(pdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), answers AS (
    SELECT dep, arr, r.da, kind, search_day, max(search_hour) AS search_hour,
        arg_max(line_id, (search_hour, line_id)) AS line_id
    FROM requests AS r JOIN {{valid_fare_lines}} AS f ON dep || arr = dc || ac AND r.da = f.da
    WHERE search_day <= f.da
    GROUP BY ALL
)
SELECT dep, arr, da, kind, search_day, (da - search_day)::INT AS lead_days, search_hour,
    min(total) AS price
FROM answers LEFT JOIN {{itinerary_totals}} USING (line_id)
GROUP BY ALL
