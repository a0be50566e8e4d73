WITH retagged AS (
    SELECT vehicle AS old_vehicle, nullif(lower(trim(vehicle, ' ')), '') AS new_vehicle,
           write_id = max(write_id) OVER (PARTITION BY measurement, new_vehicle, time_ns, field_name) AS survives
    FROM cells
)
SELECT old_vehicle, new_vehicle, count(*) AS cells, count(*) FILTER (survives) AS surviving,
       (sum(surviving) OVER (PARTITION BY new_vehicle))::BIGINT AS new_vehicle_cells
FROM retagged GROUP BY old_vehicle, new_vehicle
