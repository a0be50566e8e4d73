SELECT msg_type, vehicle, raw_ns, count(*) AS points, count(DISTINCT log_id) AS logs, min(log_id) AS first_log_id
FROM points GROUP BY ALL HAVING count(*) > 1
