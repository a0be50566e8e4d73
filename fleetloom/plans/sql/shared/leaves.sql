-- The scalars and nulls of readable payloads; of two with one name, the later in the text.
SELECT n.*, topic, topic || '/' || path AS column_name, publish_time_ns, vehicle, measurement
FROM nodes n JOIN messages USING (log_id, seq)
WHERE kind NOT IN ('object', 'array')
QUALIFY row_number() OVER (PARTITION BY log_id, seq, path ORDER BY trail DESC) = 1
