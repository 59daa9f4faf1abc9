WITH typing AS (
    SELECT csn, result_date, order_proc_id, line_no, regexp_extract(ord_value, '^(AB|A|B|O)') AS abo
    FROM delivery_result
    WHERE component_id IN ('1810065', '2512', '13413') AND result_date <= delivery_time AND regexp_matches(ord_value, '^[ABO]')
)
SELECT csn, count(abo) AS typings, last(abo ORDER BY result_date, order_proc_id, line_no) AS blood_type,
       max(result_date) AS typed_at, list_sort(list_distinct(list(abo))) AS groups_seen,
       (count(DISTINCT abo) > 1)::INT AS conflicting
FROM delivery LEFT JOIN typing USING (csn)
GROUP BY csn
