-- Every entry of cell_puts, with what is wrong with it, if anything.
SELECT seq, row_number() OVER (PARTITION BY seq ORDER BY family_no, column_no)::INT AS entry_no,
    rowkey, named.family, entry.qualifier, coalesce(entry.ts, put_ts) AS ts, entry.value,
    CASE
        WHEN coalesce(rowkey, '') = '' THEN 'bad_key'
        WHEN coalesce(named.family, '') NOT IN ('basic', 'meta', 'seen', 'stat') THEN 'bad_family'
        WHEN entry.qualifier IS NULL OR entry.value IS NULL THEN 'bad_entry'
    END AS fault
FROM cell_puts,
    unnest(families) WITH ORDINALITY AS f (named, family_no),
    unnest(named.cols) WITH ORDINALITY AS c (entry, column_no)
