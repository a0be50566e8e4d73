SELECT log_id, CASE WHEN p.points > 0 THEN 'loaded' ELSE 'empty' END AS status,
       coalesce(m.messages, 0) AS messages, coalesce(p.points, 0) AS points, first_ns, last_ns,
       coalesce(owned, 0) AS owned_points
FROM (SELECT log_id FROM flight_messages UNION SELECT log_id FROM log_files WHERE log_kind = 'flight')
LEFT JOIN (SELECT log_id, count(*) AS messages FROM flights GROUP BY log_id) m USING (log_id)
LEFT JOIN (
    SELECT log_id, count(*) AS points, min(time_ns) AS first_ns, max(time_ns) AS last_ns FROM points GROUP BY log_id
) p USING (log_id)
LEFT JOIN (
    SELECT log_id, count(*) AS owned
    FROM (SELECT max(log_id) AS log_id FROM points GROUP BY msg_type, vehicle, time_ns) GROUP BY log_id
) USING (log_id)
