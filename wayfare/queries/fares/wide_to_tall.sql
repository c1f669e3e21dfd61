SELECT wide_key || lead_label AS rowkey, 'linedata' AS qualifier, ts, value
FROM {{direct_fare_versions}}
