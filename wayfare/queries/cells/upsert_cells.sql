SELECT rowkey, family, qualifier, ts, coalesce(p.value, s.value) AS value,
    CASE WHEN p.value IS NULL THEN 'stored' WHEN s.value IS NULL THEN 'inserted' ELSE 'replaced' END
        AS origin
FROM {{cell_versions}} AS s
FULL JOIN (SELECT * FROM {{put_nested_rows}} WHERE status = 'written') AS p
    USING (rowkey, family, qualifier, ts)
