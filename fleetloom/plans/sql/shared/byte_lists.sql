-- Messages whose `data` is a non-empty list of bytes. Lists count from 1 here.
SELECT log_id, seq, topic, publish_time_ns, vehicle, list(item.number ORDER BY item.trail)::INT[] AS data
FROM messages JOIN nodes parent USING (log_id, seq) JOIN nodes item USING (log_id, seq)
WHERE parent.path = 'data' AND parent.kind = 'array' AND len(item.trail) = 2 AND item.trail[1] = parent.trail[1]
GROUP BY ALL
HAVING bool_and(item.kind = 'integer' AND item.number BETWEEN 0 AND 255)
