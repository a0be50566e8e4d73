-- Leaves with the type that their column gets from its first non-null value, and whether they fit it.
SELECT *, CASE column_type WHEN 'byte' THEN kind = 'integer' AND number BETWEEN 0 AND 255
                           WHEN 'double' THEN kind IN ('integer', 'double')
                           ELSE kind = column_type END AS fits
FROM leaves JOIN (
    SELECT column_name,
           coalesce(first(CASE WHEN kind = 'integer' AND contains(path, 'data[') THEN 'byte' ELSE kind END
                          ORDER BY log_id, seq) FILTER (kind != 'null'), 'string') AS column_type
    FROM leaves GROUP BY column_name
) USING (column_name)
