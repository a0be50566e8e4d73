SELECT log_id, topic, count(*) AS messages, count(*) FILTER (in_log > 0) AS late,
       count(*) FILTER (in_topic > 0) AS late_in_topic, max(in_log) AS max_lag_ns
FROM (
    SELECT log_id, topic,
           max(publish_time_ns) OVER (PARTITION BY log_id ORDER BY seq) - publish_time_ns AS in_log,
           max(publish_time_ns) OVER (PARTITION BY log_id, topic ORDER BY seq) - publish_time_ns AS in_topic
    FROM messages
) GROUP BY ALL
