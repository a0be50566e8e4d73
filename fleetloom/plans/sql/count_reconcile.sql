WITH identities AS (
    SELECT measurement, vehicle, bool_or(from_log) AS expected, bool_or(NOT from_log) AS held
    FROM (
        SELECT msg_type AS measurement, vehicle, time_ns, true AS from_log FROM points
        UNION ALL SELECT measurement, vehicle, time_ns, false FROM cells
    ) GROUP BY measurement, vehicle, time_ns
)
SELECT measurement, vehicle, count(*) FILTER (expected) AS expected_points, count(*) FILTER (held) AS stored_points,
       count(*) FILTER (expected AND held) AS matched_points, stored_points - expected_points AS delta,
       CASE WHEN stored_points = 0 THEN 'missing' WHEN expected_points = 0 THEN 'unexpected'
            WHEN matched_points = count(*) THEN 'ok' ELSE 'differs' END AS status
FROM identities GROUP BY measurement, vehicle
