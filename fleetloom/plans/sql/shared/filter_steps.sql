-- Readings with a filtered value, beside that of the sample just before.
SELECT *, lag(value_filtered) OVER channel AS before
FROM readings WHERE value_filtered IS NOT NULL
WINDOW channel AS (PARTITION BY log_id, topic ORDER BY publish_time_ns, seq)
QUALIFY publish_time_ns - lag(publish_time_ns) OVER channel BETWEEN 50000000 AND 150000000
