WITH gaps AS (
    SELECT log_id, topic,
           publish_time_ns - lag(publish_time_ns) OVER (PARTITION BY log_id, topic ORDER BY publish_time_ns) AS gap,
           CASE WHEN topic ^@ 'can/' THEN 100 WHEN topic ^@ 'sensor/' THEN 10
                WHEN topic ^@ 'rs232/' THEN 5 END AS nominal_hz
    FROM (SELECT DISTINCT log_id, topic, publish_time_ns FROM topic_messages)
)
SELECT log_id, topic, count(*) AS instants, min(gap) AS min_gap_ns, avg(gap) AS mean_gap_ns, max(gap) AS max_gap_ns,
       1e9 / avg(gap) AS rate_hz, nominal_hz,
       CASE WHEN nominal_hz IS NOT NULL THEN count(*) FILTER (gap > 1500000000 // nominal_hz) END AS long_gaps
FROM gaps GROUP BY log_id, topic, nominal_hz
