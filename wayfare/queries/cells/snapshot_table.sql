SELECT seq, 'cell_store_20241220063000' AS snapshot_name, rowkey, family, qualifier, ts, value,
    NOT EXISTS (FROM cell_deletes AS d WHERE whole_row AND d.rowkey = c.rowkey) AS still_live
FROM cell_store AS c
