SELECT log_id, topic, count(*) AS pairs, count(*) FILTER (off > 0.001) AS mismatches,
       max(off) FILTER (off > 0.001) AS max_error, min(publish_time_ns) FILTER (off > 0.001) AS first_mismatch_ns
FROM (SELECT *, abs(value_filtered - (0.1 * value_raw + 0.9 * before)) AS off FROM filter_steps)
GROUP BY ALL
