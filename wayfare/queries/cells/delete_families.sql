SELECT * FROM cell_store AS c
WHERE NOT (family IN ('meta', 'seen') AND EXISTS (FROM cell_deletes AS d WHERE d.rowkey = c.rowkey))
