SELECT * FROM point_fields
QUALIFY row_number() OVER (PARTITION BY msg_type, vehicle, time_ns, field_name ORDER BY log_id DESC, seq DESC) = 1
