-- The flight messages that a load stores, with their repaired time.
SELECT *, (place + max(raw_ns - place) OVER (PARTITION BY log_id, msg_type ORDER BY seq))::BIGINT AS time_ns
FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id, msg_type ORDER BY seq) AS place
    FROM flights WHERE NOT is_metadata AND raw_ns IS NOT NULL
)
