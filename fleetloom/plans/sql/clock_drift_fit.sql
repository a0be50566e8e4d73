WITH observed AS (
    SELECT log_id, (publish_time_ns - start_ns) // 1000000000 AS elapsed, min(latency) / 1000 AS delay
    FROM (SELECT *, min(publish_time_ns) OVER (PARTITION BY log_id) AS start_ns FROM messages)
    GROUP BY ALL
)
SELECT log_id, count(*) AS observations,
       regr_intercept(delay, elapsed) AS offset_us, regr_slope(delay, elapsed) AS drift_ppm
FROM observed GROUP BY log_id HAVING count(*) > 1
