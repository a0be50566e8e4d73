SELECT bucket_s, measurement, vehicle, field_name, time_ns - (time_ns % width + width) % width AS bucket_ns,
       count(*) AS samples, min(value_num) AS min_value, max(value_num) AS max_value, avg(value_num) AS mean_value,
       arg_min(value_num, time_ns) AS open_value, arg_max(value_num, time_ns) AS close_value
FROM (SELECT *, unnest([5, 60]) AS bucket_s, bucket_s * 1000000000::BIGINT AS width FROM cells)
WHERE isfinite(value_num)
GROUP BY ALL
