SELECT measurement, vehicle, time_ns, field_name, value_num, value_text, write_id FROM cells
