WITH channels AS (
    SELECT log_id, topic, min(publish_time_ns) AS first_ns, max(publish_time_ns) AS last_ns,
           CASE WHEN topic ^@ 'can/' THEN 10 WHEN topic ^@ 'sensor/' THEN 100
                WHEN topic ^@ 'rs232/' THEN 200 END AS period_ms
    FROM (SELECT * FROM topic_messages FULL JOIN topic_channels USING (log_id, topic))
    GROUP BY log_id, topic
), marks AS (
    SELECT log_id, topic, publish_time_ns AS end_ns FROM topic_messages
    UNION
    SELECT log_id, topic, unnest(ends) FROM channels JOIN (
        SELECT log_id, [min(publish_time_ns), max(publish_time_ns)] AS ends FROM topic_messages GROUP BY log_id
    ) USING (log_id)
)
SELECT log_id, topic, lag(end_ns) OVER (PARTITION BY log_id, topic ORDER BY end_ns) AS start_ns, end_ns,
       CASE WHEN first_ns IS NULL THEN 'silent' WHEN first_ns > start_ns THEN 'late_start'
            WHEN last_ns < end_ns THEN 'early_end' ELSE 'gap' END AS kind
FROM marks JOIN channels USING (log_id, topic)
QUALIFY end_ns - start_ns > period_ms * 3500000
