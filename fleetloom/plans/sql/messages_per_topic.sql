SELECT log_id, grouping(topic) = 1 AS is_total, topic, coalesce(sum(found), 0)::BIGINT AS messages,
       sum(declared_count)::BIGINT AS declared,
       CASE WHEN declared IS NULL THEN 'undeclared' WHEN messages < declared THEN 'short'
            WHEN messages > declared THEN 'surplus' ELSE 'complete' END AS status
FROM (
    SELECT * FROM (SELECT log_id, topic, count(DISTINCT seq) AS found FROM topic_messages GROUP BY ALL)
    FULL JOIN topic_channels USING (log_id, topic)
)
GROUP BY GROUPING SETS ((log_id, topic), (log_id))
