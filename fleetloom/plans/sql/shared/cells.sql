-- The last write with a value to each field of each point.
SELECT * FROM (SELECT * REPLACE (nullif(vehicle, '') AS vehicle) FROM point_writes)
WHERE value_num IS NOT NULL OR value_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY measurement, vehicle, time_ns, field_name ORDER BY write_id DESC) = 1
