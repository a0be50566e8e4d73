SELECT measurement, vehicle, time_ns,
       last_value(COLUMNS('^(can|rs232|sensor)') IGNORE NULLS) OVER (
           PARTITION BY measurement, vehicle ORDER BY time_ns RANGE BETWEEN 500000000 PRECEDING AND CURRENT ROW)
FROM merged_rows
