SELECT log_id, len(content) AS messages, min(log_id) OVER copies AS original_log_id, count(*) OVER copies AS group_size
FROM (
    SELECT log_id, list((topic, log_time_ns, publish_time_ns, payload) ORDER BY seq) AS content
    FROM messages GROUP BY log_id
)
WINDOW copies AS (PARTITION BY content)
