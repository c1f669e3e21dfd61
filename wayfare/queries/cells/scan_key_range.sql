SELECT * FROM {{newest_cells}} WHERE rowkey >= 'G' AND rowkey < 'g'
