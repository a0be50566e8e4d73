SELECT g.vehicle, (floor(g.value_num)::INT // 5 * 5) AS speed_band, count(*) AS instants,
       avg(b.value_num) AS mean_curr, max(b.value_num) AS max_curr
FROM cells g JOIN cells b ON g.vehicle IS NOT DISTINCT FROM b.vehicle AND g.time_ns = b.time_ns
WHERE g.measurement = 'GPS' AND g.field_name = 'Spd' AND g.value_num BETWEEN 0 AND 1000
  AND b.measurement = 'BAT' AND b.field_name = 'Curr' AND isfinite(b.value_num)
GROUP BY ALL
