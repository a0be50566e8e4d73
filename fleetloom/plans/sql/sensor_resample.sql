WITH grid AS (
    SELECT DISTINCT log_id, topic, (publish_time_ns // 250000000 + unnest(range(-1, 6))) * 250000000 AS grid_ns
    FROM samples
)
SELECT g.log_id, g.topic, grid_ns,
       CASE WHEN a.publish_time_ns = grid_ns THEN a.value_raw
            ELSE a.value_raw + (b.value_raw - a.value_raw) * (grid_ns - a.publish_time_ns)
                               / (b.publish_time_ns - a.publish_time_ns) END AS resampled
FROM grid g
ASOF JOIN samples a ON a.log_id = g.log_id AND a.topic = g.topic AND a.publish_time_ns <= grid_ns
ASOF JOIN samples b ON b.log_id = g.log_id AND b.topic = g.topic AND b.publish_time_ns >= grid_ns
WHERE b.publish_time_ns - a.publish_time_ns <= 1000000000
