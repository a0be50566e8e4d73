SELECT log_id, seq, topic, publish_time_ns, value_raw,
       list_reduce(history, lambda average, value: 0.1 * value + 0.9 * average) AS ema
FROM (
    SELECT *, list(value_raw) FILTER (value_raw IS NOT NULL)
              OVER (PARTITION BY log_id, topic ORDER BY publish_time_ns, seq) AS history
    FROM sensor_messages
)
