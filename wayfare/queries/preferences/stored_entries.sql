-- The non-empty pieces of the packed serving table, split into fields.
SELECT userid, pos::INT AS pos, string_split(translate(piece, '()', ''), ',') AS fields,
    len(fields) = 5 AND regexp_full_match(fields[5], '[0-9]+(\.[0-9]+)?') AS ok
FROM pref_store, unnest(string_split(data, '#')) WITH ORDINALITY AS t (piece, pos)
WHERE piece <> ''
