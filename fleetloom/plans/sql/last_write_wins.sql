SELECT msg_type, vehicle, raw_ns, log_id, seq, fields_json,
       count(*) OVER (PARTITION BY msg_type, vehicle, raw_ns) - 1 AS overwritten
FROM points
QUALIFY row_number() OVER (PARTITION BY msg_type, vehicle, raw_ns ORDER BY log_id DESC, seq DESC) = 1
