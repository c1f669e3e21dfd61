SELECT row_number() OVER (ORDER BY rowkey)::INT AS split_no, rowkey AS split_key
FROM {{numbered_row_keys}}
WHERE below > 0 AND list_contains(list_transform(range(1, 16), lambda i: i * total // 16), below)
