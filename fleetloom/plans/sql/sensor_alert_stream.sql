SELECT log_id, seq, topic, publish_time_ns, value_raw,
       list_reduce(history, lambda average, value: 0.1 * value + 0.9 * average) AS ema_before
FROM (
    SELECT *, list(value_raw) OVER (PARTITION BY log_id, topic ORDER BY seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS history
    FROM readings
)
WHERE abs(value_raw - ema_before) > 30
