SELECT measurement, vehicle, field_name, time_ns, write_id, value_num, value_text
FROM cells QUALIFY time_ns = max(time_ns) OVER (PARTITION BY measurement, vehicle, field_name)
