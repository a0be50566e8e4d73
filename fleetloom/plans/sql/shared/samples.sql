-- One reading per channel and instant: the last one sent.
SELECT * FROM readings QUALIFY seq = max(seq) OVER (PARTITION BY log_id, topic, publish_time_ns)
