WITH frozen AS (
    SELECT DISTINCT column_name, true AS known FROM leaves JOIN log_files USING (log_id)
    WHERE registered_at < (SELECT min(registered_at) FROM log_files) + INTERVAL 7 DAY
)
SELECT log_id, count(DISTINCT seq) AS messages, count(known) AS known_cells,
       count(column_name) FILTER (known IS NULL) AS ignored_cells,
       count(DISTINCT column_name) FILTER (known IS NULL) AS ignored_columns,
       min(column_name) FILTER (known IS NULL) AS first_ignored
FROM messages
LEFT JOIN (SELECT * FROM leaves WHERE kind != 'null') USING (log_id, seq)
LEFT JOIN frozen USING (column_name)
GROUP BY log_id
