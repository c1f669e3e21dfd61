SELECT rowkey, family,
    list({'qualifier': qualifier, 'value': value, 'ts': ts} ORDER BY qualifier) AS cols
FROM {{newest_cells}} WHERE family IN ('basic', 'seen') GROUP BY ALL
