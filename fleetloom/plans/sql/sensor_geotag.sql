SELECT r.log_id, r.seq, r.vehicle, value_raw, raw_ns AS fix_ns, lat, lng
FROM readings r
LEFT JOIN fixes f ON f.vehicle = r.vehicle AND raw_ns BETWEEN publish_time_ns - 2000000000 AND publish_time_ns
QUALIFY row_number() OVER (PARTITION BY r.log_id, r.seq ORDER BY raw_ns DESC, f.log_id DESC, f.seq DESC) = 1
