SELECT log_id, seq, signal_name, publish_time_ns,
       list_reduce(data[start_byte + 1:start_byte + byte_count]::BIGINT[],
                   lambda high, low: 256 * high + low) AS raw_value,
       greatest(least(raw_value, max_value), min_value) AS clamped_value, raw_value != clamped_value AS clamped
FROM frames JOIN can_signals USING (topic)
WHERE byte_count BETWEEN 1 AND 7 AND start_byte >= 0 AND start_byte::BIGINT + byte_count <= 8
