SELECT * FROM cell_store AS c
WHERE NOT (family = 'basic' AND qualifier IN ('depdate', 'rate')
    AND EXISTS (FROM cell_deletes AS d WHERE d.rowkey = c.rowkey))
