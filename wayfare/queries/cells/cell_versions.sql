-- The last write of every stored version.
SELECT rowkey, family, qualifier, ts, arg_max(value, seq) AS value FROM cell_store GROUP BY ALL
