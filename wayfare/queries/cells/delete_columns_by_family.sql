SELECT * FROM cell_store AS c
WHERE NOT (
    (family, qualifier) IN (('basic', 'cabin'), ('meta', 'device'), ('meta', 'note'),
        ('stat', 'score'))
    AND EXISTS (FROM cell_deletes AS d WHERE d.rowkey = c.rowkey))
