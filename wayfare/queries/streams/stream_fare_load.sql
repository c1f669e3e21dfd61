SELECT * FROM {{fare_snapshot_load}}
QUALIFY ts = max(ts) OVER (PARTITION BY table_year, rowkey, qualifier)
