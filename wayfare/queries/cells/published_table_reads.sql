WITH current AS (
    SELECT * FROM {{compact_cell_table}}
    QUALIFY ts = max(ts) OVER (PARTITION BY rowkey, family, qualifier)
)
SELECT 'scan' AS access, * FROM current WHERE rowkey >= 'J' AND rowkey < 'e'
UNION ALL
SELECT 'get', * FROM current
WHERE family = 'basic' AND rowkey IN (SELECT user_id FROM air_order_details)
