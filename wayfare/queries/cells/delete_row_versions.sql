SELECT * FROM cell_store
ANTI JOIN (SELECT * FROM {{delete_targets}} WHERE NOT whole_row AND family = 'basic')
    USING (rowkey, family, qualifier, ts)
