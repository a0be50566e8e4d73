-- Each topic message once, with its log's tag and measurement.
SELECT m.*, log_time_ns - publish_time_ns AS latency, nullif(vehicle, '') AS vehicle,
       coalesce(nullif(measurement, ''), 'sensor_data') AS measurement
FROM (SELECT DISTINCT * FROM topic_messages) m LEFT JOIN log_files USING (log_id)
