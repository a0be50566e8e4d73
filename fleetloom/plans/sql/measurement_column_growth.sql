WITH used AS (
    SELECT DISTINCT log_id, column_name, log_id = min(log_id) OVER (PARTITION BY measurement, column_name) AS is_new
    FROM leaves WHERE kind != 'null'
)
SELECT log_id, measurement, count(column_name) AS log_columns, count(*) FILTER (is_new) AS new_columns,
       (3 + sum(new_columns) OVER (PARTITION BY measurement ORDER BY log_id))::BIGINT AS total_columns,
       total_columns > 250 AS over_limit
FROM (SELECT DISTINCT log_id, measurement FROM messages) LEFT JOIN used USING (log_id)
GROUP BY log_id, measurement
