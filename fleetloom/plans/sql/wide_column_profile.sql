WITH entries AS (
    SELECT * FROM (SELECT DISTINCT log_id, seq, COLUMNS('^(can|rs232|sensor)')::DOUBLE FROM wide_rows)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^(can|rs232|sensor)')))
)
SELECT column_name, replace(lower(column_type), 'integer', 'int') AS column_type,
       count(*) FILTER (NOT isnan(value)) AS filled, count(*) FILTER (isnan(value)) AS nan_count,
       count(seq) - count(value) AS null_count, count(DISTINCT log_id) FILTER (NOT isnan(value)) AS logs,
       min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value,
       avg(value) FILTER (isfinite(value)) AS mean_value, filled = 0 AS dropped
FROM (DESCRIBE SELECT COLUMNS('^(can|rs232|sensor)') FROM wide_rows) LEFT JOIN entries USING (column_name)
GROUP BY 1, 2
