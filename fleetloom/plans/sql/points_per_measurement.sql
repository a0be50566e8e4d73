SELECT false AS is_total, msg_type, count(*) AS points, count(DISTINCT log_id) AS logs,
       (row_number() OVER (ORDER BY count(*) DESC, min((log_id, seq))))::INT AS place
FROM points GROUP BY msg_type
UNION ALL
SELECT true, NULL, count(*), count(DISTINCT log_id), NULL FROM points
