SELECT rowkey, family, list({'qualifier': qualifier, 'value': value} ORDER BY qualifier) AS cols
FROM {{newest_cells}} WHERE family IN ('meta', 'seen') GROUP BY ALL
