SELECT * FROM cell_store AS c
ANTI JOIN {{delete_targets}} AS d ON d.rowkey = c.rowkey AND (
    d.whole_row OR d.family = c.family AND (
        d.qualifier IS NULL OR d.qualifier = c.qualifier AND (d.ts IS NULL OR d.ts = c.ts)))
