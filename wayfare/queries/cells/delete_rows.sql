SELECT * FROM cell_store ANTI JOIN (SELECT rowkey FROM cell_deletes WHERE whole_row) USING (rowkey)
