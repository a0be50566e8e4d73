-- One row per point and scalar field, or its placeholder.
SELECT log_id, seq, msg_type, vehicle, time_ns, coalesce(m.field_name, '_placeholder') AS field_name,
       CASE WHEN m.field_name IS NULL THEN 1 ELSE value_int END AS value_int, value_double, value_bool, value_text
FROM points
LEFT JOIN (SELECT * FROM flight_members WHERE type NOT IN ('NULL', 'ARRAY', 'OBJECT')) m USING (log_id, seq)
