-- Per point and column, the last value that is neither null nor NaN.
SELECT measurement, vehicle, time_ns,
       any_value(CASE WHEN NOT isnan(COLUMNS('^(log_time|can|rs232|sensor)'))
                      THEN COLUMNS('^(log_time|can|rs232|sensor)') END ORDER BY log_id DESC, seq DESC)
FROM wide_points GROUP BY measurement, vehicle, time_ns
