SELECT rowkey,
    coalesce(list(entry ORDER BY qualifier) FILTER (family = 'basic'), []) AS basic,
    coalesce(list(entry ORDER BY qualifier) FILTER (family = 'meta'), []) AS meta
FROM (SELECT *, {'qualifier': qualifier, 'value': value} AS entry FROM {{read_columns_ts}})
GROUP BY rowkey
