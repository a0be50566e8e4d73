SELECT column_name, (2 + row_number() OVER (ORDER BY column_name))::INT AS column_no, column_type,
       (SELECT count(*) FROM messages) AS table_rows,
       count(*) FILTER (fits) AS filled, count(*) FILTER (NOT fits AND kind != 'null') AS rejected,
       min(number) FILTER (fits) AS min_value, max(number) FILTER (fits) AS max_value
FROM typed_leaves GROUP BY column_name, column_type
