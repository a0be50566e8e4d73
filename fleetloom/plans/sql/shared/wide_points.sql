-- Each wide row with a publish time once, under the key of the point that it merges into.
SELECT coalesce(nullif(measurement, ''), 'sensor_data') AS measurement, nullif(vehicle, '') AS vehicle,
       publish_time AS time_ns, w.* EXCLUDE (publish_time)
FROM (SELECT DISTINCT * FROM wide_rows) w LEFT JOIN log_files USING (log_id)
WHERE publish_time IS NOT NULL
