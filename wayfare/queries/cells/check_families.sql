WITH named AS (
    SELECT DISTINCT seq, entry.family FROM cell_puts, unnest(families) AS t (entry)
    WHERE entry.family IS NOT NULL
)
SELECT family, stored_cells > 0 AS present, stored_cells, requests
FROM (
    SELECT family,
        (SELECT count(*) FROM cell_store AS c WHERE c.family = w.family) AS stored_cells,
        (SELECT count(*) FROM named AS n WHERE n.family = w.family) AS requests
    FROM (SELECT family FROM named UNION SELECT unnest(['basic', 'meta', 'audit'])) AS w
)
