-- One row per target of a delete request, and one without a target for every request.
SELECT seq, rowkey, whole_row, target.*
FROM (SELECT *, unnest(list_append(targets, NULL)) AS target FROM cell_deletes)
