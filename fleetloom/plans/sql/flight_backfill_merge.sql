SELECT coalesce(c.measurement, f.msg_type) AS measurement, coalesce(c.vehicle, f.vehicle) AS vehicle,
       count(*) FILTER (write_id IS NULL) AS inserted,
       count(*) FILTER (write_id IS NOT NULL AND seq IS NOT NULL AND NOT same) AS updated,
       count(*) FILTER (same) AS unchanged,
       count(*) FILTER (seq IS NULL) AS kept,
       count(*) AS total_cells
FROM cells c FULL JOIN flight_cells f
  ON c.measurement = f.msg_type AND c.vehicle IS NOT DISTINCT FROM f.vehicle
 AND c.time_ns = f.time_ns AND c.field_name = f.field_name,
LATERAL (
    SELECT value_num IS NOT DISTINCT FROM coalesce(value_double, value_int, value_bool::INT)
           AND c.value_text IS NOT DISTINCT FROM f.value_text AS same
)
GROUP BY 1, 2
