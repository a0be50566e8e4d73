WITH logs AS (
    SELECT log_id, count(seq) AS found, max(publish_time_ns) - min(publish_time_ns) AS span_ns,
           count(*) FILTER (NOT readable) AS unreadable, count(*) FILTER (latency > 50000000) AS slow,
           count(*) FILTER (readable AND latency <= 50000000) AS good
    FROM payloads FULL JOIN (SELECT log_id FROM log_files WHERE log_kind = 'topic') USING (log_id)
    GROUP BY log_id
), shortfalls AS (
    SELECT log_id, count(*) FILTER (heard IS NULL) AS silent,
           sum(greatest(declared_count - coalesce(heard, 0), 0)) AS short
    FROM topic_channels
    LEFT JOIN (SELECT log_id, topic, count(*) AS heard FROM messages GROUP BY ALL) USING (log_id, topic)
    GROUP BY log_id
)
SELECT log_id, nullif(vehicle, '') AS vehicle, found AS messages, span_ns, unreadable, slow,
       coalesce(silent, 0) AS silent_channels, coalesce(short, 0)::BIGINT AS missing,
       good / nullif(found + missing, 0) AS good_share
FROM logs LEFT JOIN shortfalls USING (log_id) LEFT JOIN log_files USING (log_id)
