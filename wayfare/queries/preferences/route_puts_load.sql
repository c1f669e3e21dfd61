SELECT userid AS rowkey, qualifier, arg_min(value, rk) AS value, count(*)::INT AS writes
FROM {{printed_top_routes}} UNPIVOT (value FOR qualifier IN (dep, arr, depdate, cabin, rate))
GROUP BY userid, qualifier
