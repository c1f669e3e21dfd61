WITH fares AS (SELECT * FROM {{current_fares}})
SELECT userid, dep, arr, depdate, f.price, best_price, best_da
FROM {{stored_routes}}
LEFT JOIN fares AS f ON f.dc = dep AND f.ac = arr AND f.da::VARCHAR = depdate
LEFT JOIN (
    SELECT dc, ac, min(price) AS best_price, first(da ORDER BY price, da) AS best_da
    FROM fares WHERE da >= DATE '2024-12-20' GROUP BY ALL
) AS b ON b.dc = dep AND b.ac = arr
