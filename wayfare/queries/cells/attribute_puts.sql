-- The storable cells in the free columns of flat_rows.
SELECT seq, entry_no, rowkey, 'meta' AS family, entry.qualifier, coalesce(entry.ts, put_ts) AS ts,
    entry.value
FROM flat_rows, unnest(attrs) WITH ORDINALITY AS t (entry, entry_no)
WHERE rowkey <> '' AND entry.qualifier IS NOT NULL AND entry.value IS NOT NULL
