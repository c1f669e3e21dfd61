SELECT userid, dep, arr, depdate, price, highest_price
FROM {{current_fares}}
JOIN (SELECT dc, ac, da, max(price) AS highest_price FROM {{fare_quotes}} GROUP BY ALL)
    USING (dc, ac, da)
JOIN {{stored_routes}} ON dep = dc AND arr = ac AND depdate = da::VARCHAR
WHERE da >= DATE '2024-12-20' AND price < highest_price AND price <= 0.9 * highest_price
