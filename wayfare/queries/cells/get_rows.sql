SELECT rowkey, cols IS NOT NULL AS found, coalesce(cols, []) AS cols
FROM (SELECT DISTINCT user_id AS rowkey FROM air_order_details WHERE user_id IS NOT NULL)
LEFT JOIN (
    SELECT rowkey, list({'family': family, 'qualifier': qualifier, 'value': value}
        ORDER BY family, qualifier) AS cols
    FROM {{newest_cells}} GROUP BY rowkey
) USING (rowkey)
