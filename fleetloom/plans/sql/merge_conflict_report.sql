SELECT measurement, vehicle, time_ns, column_name, count(*) AS writes, count(DISTINCT log_id) AS logs,
       min(value) AS min_value, max(value) AS max_value, last(value ORDER BY log_id, seq) AS kept_value
FROM wide_points UNPIVOT (value FOR column_name IN (COLUMNS('^(can|rs232|sensor)')))
WHERE NOT isnan(value)
GROUP BY ALL HAVING min(value) < max(value)
