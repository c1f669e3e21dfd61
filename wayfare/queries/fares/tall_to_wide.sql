SELECT wide_key AS rowkey,
    list({'qualifier': lead_label, 'ts': ts, 'value': value, 'versions': versions}
        ORDER BY lead_label) AS cols
FROM (
    SELECT wide_key, lead_label, max(ts) AS ts, arg_max(value, ts) AS value,
        count(*)::INT AS versions
    FROM {{direct_fare_versions}} GROUP BY ALL
) GROUP BY wide_key
