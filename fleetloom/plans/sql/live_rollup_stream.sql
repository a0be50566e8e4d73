SELECT measurement, nullif(vehicle, '') AS vehicle, field_name,
       time_ns - (time_ns % 10000000000 + 10000000000) % 10000000000 AS window_start_ns,
       count(timely) AS on_time, count(*) - count(timely) AS late,
       min(timely) AS min_value, max(timely) AS max_value, avg(timely) AS mean_value
FROM (
    SELECT DISTINCT *, CASE WHEN epoch_ns(received_at) - time_ns <= 60000000000 THEN value_num END AS timely
    FROM point_writes WHERE isfinite(value_num)
)
GROUP BY 1, 2, 3, 4
