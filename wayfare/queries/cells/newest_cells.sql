-- The newest cell of every stored column.
SELECT rowkey, family, qualifier, ts, value FROM cell_store
QUALIFY row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC, seq DESC) = 1
