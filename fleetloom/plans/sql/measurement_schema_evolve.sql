WITH valued AS (
    SELECT *, row_number() OVER (
        PARTITION BY measurement, vehicle, publish_time_ns, column_name ORDER BY log_id DESC, seq DESC) = 1 AS stored
    FROM leaves WHERE kind != 'null'
), by_log AS (
    SELECT DISTINCT measurement, column_name, log_id,
           CASE WHEN min(kind) OVER so_far = max(kind) OVER so_far THEN min(kind) OVER so_far
                WHEN bool_and(number IS NOT NULL) OVER so_far THEN 'double' ELSE 'string' END AS column_type
    FROM valued WINDOW so_far AS (PARTITION BY measurement, column_name ORDER BY log_id)
), history AS (
    SELECT measurement, column_name, last(column_type ORDER BY log_id) AS column_type, min(log_id) AS first_log_id,
           max(log_id) FILTER (changed) AS widened_log_id
    FROM (
        SELECT *, column_type != lag(column_type) OVER (PARTITION BY measurement, column_name ORDER BY log_id) AS changed
        FROM by_log
    ) GROUP BY ALL
)
SELECT history.*, count(*) AS filled, min(number) FILTER (column_type != 'string') AS min_value,
       max(number) FILTER (column_type != 'string') AS max_value,
       sum(abs(number)) FILTER (column_type != 'string') AS abs_sum
FROM history JOIN valued USING (measurement, column_name) WHERE stored GROUP BY ALL
