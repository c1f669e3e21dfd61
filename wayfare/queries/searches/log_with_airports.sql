-- The search log with city codes resolved to airports.
SELECT * REPLACE (
    CASE dep WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG'
        ELSE dep END AS dep,
    CASE arr WHEN 'SHS_C' THEN 'SHA' WHEN 'BJS_C' THEN 'PEK' WHEN 'CQS_C' THEN 'CKG'
        ELSE arr END AS arr)
FROM search_log
