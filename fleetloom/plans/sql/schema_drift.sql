WITH channels AS (
    SELECT log_id, topic, vehicle, count(*) AS size,
           lag(log_id) OVER (PARTITION BY vehicle, topic ORDER BY log_id) AS previous_log_id
    FROM payloads WHERE readable AND vehicle IS NOT NULL GROUP BY log_id, topic, vehicle
), usual AS (
    SELECT log_id, topic, column_name, first(kind ORDER BY found DESC, kind) AS kind
    FROM (SELECT log_id, topic, column_name, kind, count(*) AS found FROM leaves WHERE kind != 'null' GROUP BY ALL)
    JOIN channels USING (log_id, topic)
    GROUP BY log_id, topic, column_name, size HAVING sum(found) > size / 2
)
SELECT c.log_id, c.topic, column_name, vehicle, previous_log_id,
       max(kind) FILTER (u.log_id = previous_log_id) AS old_type, max(kind) FILTER (u.log_id = c.log_id) AS new_type
FROM channels c JOIN usual u ON u.topic = c.topic AND u.log_id IN (c.log_id, previous_log_id)
WHERE previous_log_id IS NOT NULL
GROUP BY ALL HAVING old_type IS DISTINCT FROM new_type
