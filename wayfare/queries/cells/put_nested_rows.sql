SELECT * EXCLUDE (fault), coalesce(fault, if(
    row_number() OVER (
        PARTITION BY fault, rowkey, family, qualifier, ts ORDER BY seq DESC, entry_no DESC) = 1,
    'written', 'overwritten')) AS status
FROM {{nested_entries}}
