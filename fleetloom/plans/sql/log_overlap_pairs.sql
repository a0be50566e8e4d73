WITH spans AS (
    SELECT log_id, measurement, vehicle, min(publish_time_ns) AS start_ns, max(publish_time_ns) AS end_ns,
           list(DISTINCT publish_time_ns) AS instants
    FROM messages GROUP BY ALL
)
SELECT a.log_id AS log_a, b.log_id AS log_b, a.measurement, a.vehicle,
       least(a.end_ns, b.end_ns) - greatest(a.start_ns, b.start_ns) AS overlap_ns,
       len(list_intersect(a.instants, b.instants)) AS shared_instants
FROM spans a JOIN spans b
  ON a.measurement = b.measurement AND a.vehicle IS NOT DISTINCT FROM b.vehicle AND a.log_id < b.log_id
WHERE overlap_ns >= 0
