-- The direct lines with their lowest price.
SELECT line_id, dc, ac, da, search_day, search_hour,
    list_min(list_transform(json_extract_string(dl, '$[*][*].cs[*].fp'),
        lambda fp: TRY_CAST(regexp_extract(fp, '^[0-9]{1,9}$') AS INT))) AS price
FROM {{valid_fare_lines}} WHERE kind = 'zhifei' AND price IS NOT NULL
