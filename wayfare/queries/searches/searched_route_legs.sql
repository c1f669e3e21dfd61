WITH RECURSIVE ways (dep, arr, legs) USING KEY (dep, arr) AS (
    SELECT scode, ecode, 1 FROM {{known_routes}}
    UNION ALL
    SELECT DISTINCT w.dep, ecode, w.legs + 1
    FROM ways AS w JOIN {{known_routes}} ON scode = w.arr
    ANTI JOIN recurring.ways AS known ON known.dep = w.dep AND known.arr = ecode
)
SELECT dep, arr, count(*) AS searches, if(dep = arr, 0, any_value(legs)) AS legs
FROM {{routed_searches}} LEFT JOIN ways USING (dep, arr) GROUP BY dep, arr
