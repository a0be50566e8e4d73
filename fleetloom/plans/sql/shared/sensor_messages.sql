-- Every sensor message, with its two numbers where it has them.
SELECT log_id, seq, topic, publish_time_ns, vehicle,
       max(number) FILTER (key = 'value_raw') AS value_raw,
       max(number) FILTER (key = 'value_filtered') AS value_filtered
FROM messages LEFT JOIN (SELECT * FROM nodes WHERE len(trail) = 1) USING (log_id, seq)
WHERE starts_with(topic, 'sensor/')
GROUP BY ALL
