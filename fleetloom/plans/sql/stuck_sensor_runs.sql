SELECT log_id, topic, first(seq ORDER BY publish_time_ns, seq) AS start_seq, min(publish_time_ns) AS start_ns,
       max(publish_time_ns) AS end_ns, count(*) AS readings, value_raw AS stuck_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id, topic ORDER BY publish_time_ns, seq)
              - row_number() OVER (PARTITION BY log_id, topic, value_raw ORDER BY publish_time_ns, seq) AS run
    FROM readings
)
GROUP BY log_id, topic, value_raw, run HAVING count(*) >= 5
