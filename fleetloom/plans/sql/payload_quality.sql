WITH judged AS (
    SELECT log_id,
           CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 1 WHEN text IS NULL THEN 2 WHEN doc IS NULL THEN 3
                WHEN NOT readable THEN 4 WHEN valued IS NULL THEN 5 ELSE 6 END AS state
    FROM payloads LEFT JOIN (
        SELECT DISTINCT log_id, seq, true AS valued FROM nodes WHERE kind NOT IN ('null', 'array', 'object')
    ) USING (log_id, seq)
)
SELECT log_id, count(*) AS messages, delivered - count(*) AS repeated_rows,
       count(*) FILTER (state = 1) AS no_payload, count(*) FILTER (state = 2) AS bad_utf8,
       count(*) FILTER (state = 3) AS bad_json, count(*) FILTER (state = 4) AS not_object,
       count(*) FILTER (state = 5) AS no_values, count(*) FILTER (state = 6) AS usable
FROM judged JOIN (SELECT log_id, count(*) AS delivered FROM topic_messages GROUP BY log_id) USING (log_id)
GROUP BY log_id, delivered
