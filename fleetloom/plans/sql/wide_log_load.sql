SELECT measurement, vehicle, time_ns, log_time, list_count(leaf_values) AS filled, list_sum(leaf_values) AS value_sum
FROM (SELECT *, list_value(*COLUMNS('^(can|rs232|sensor)')) AS leaf_values FROM merged_rows)
