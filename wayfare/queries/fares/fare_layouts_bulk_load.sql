WITH cells AS (
    SELECT wide_key, lead_label, ts,
        list_filter(json_extract(value, '$[*][*]')::VARCHAR[], lambda leg: leg LIKE '{%') AS legs,
        concat('{"fl": [', array_to_string(legs, ','), ']}') AS flights
    FROM {{direct_fare_versions}}
    QUALIFY row_number() OVER (PARTITION BY wide_key, lead_label ORDER BY ts DESC) <= 24
)
SELECT 'wide' AS layout, wide_key AS rowkey, lead_label AS qualifier, ts, flights AS value
    FROM cells
UNION ALL
SELECT 'tall', wide_key || lead_label, 'linedata', ts, flights FROM cells
