SELECT measurement, vehicle, count(DISTINCT time_ns) AS points, count(DISTINCT field_name) AS fields, count(*) AS cells,
       min(time_ns) AS first_ns, max(time_ns) AS last_ns
FROM cells GROUP BY ALL
