SELECT * FROM (
    SELECT rowkey, qualifier, arg_max(value, (ts, is_put, seq)) AS value
    FROM (
        SELECT *, 0 AS is_put FROM cell_store
        UNION ALL BY NAME
        SELECT *, 1 AS is_put FROM {{positional_puts}}
    )
    WHERE family = 'basic' AND qualifier IN ('dep', 'arr', 'depdate', 'cabin', 'rate')
    GROUP BY ALL
) PIVOT (max(value) FOR qualifier IN ('dep', 'arr', 'depdate', 'cabin', 'rate'))
