-- The storable cells in the positional values of flat_rows.
SELECT seq, rowkey, 'basic' AS family,
    ['dep', 'arr', 'depdate', 'cabin', 'rate'][entry_no] AS qualifier, put_ts AS ts, value
FROM flat_rows, unnest(vals) WITH ORDINALITY AS t (value, entry_no)
WHERE rowkey <> '' AND entry_no <= 5 AND value IS NOT NULL
