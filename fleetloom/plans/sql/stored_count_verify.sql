WITH pushed AS (
    SELECT 'flight_logs' AS database_name, msg_type AS measurement, vehicle, time_ns FROM points
    UNION ALL SELECT 'sensor_logs', measurement, vehicle, time_ns FROM wide_points
    UNION ALL VALUES ('flight_logs', 'PARM', NULL, NULL), ('sensor_logs', 'sensor_data_clean', NULL, NULL)
)
SELECT database_name, measurement, count(time_ns) AS pushed_rows,
       nullif(count(DISTINCT (vehicle, time_ns)) FILTER (time_ns IS NOT NULL), 0) AS stored_rows,
       CASE WHEN stored_rows IS NULL THEN 'missing' WHEN stored_rows < pushed_rows THEN 'merged' ELSE 'ok' END AS status
FROM pushed GROUP BY database_name, measurement
