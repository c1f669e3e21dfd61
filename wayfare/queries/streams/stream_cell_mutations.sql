SELECT rowkey, family, qualifier, max(ts) AS ts, arg_max(value, (ts, seq, entry_no)) AS value
FROM {{surviving_puts}} GROUP BY ALL
