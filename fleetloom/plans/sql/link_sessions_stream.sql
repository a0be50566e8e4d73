WITH spaced AS (
    SELECT *, time_ns - lag(time_ns) OVER (PARTITION BY vehicle ORDER BY time_ns) > 10000000000 AS after_silence
    FROM (SELECT DISTINCT write_id, vehicle, time_ns, measurement FROM point_writes WHERE vehicle != '')
)
SELECT vehicle, min(time_ns) AS start_ns, max(time_ns) AS end_ns, count(*) AS writes,
       count(DISTINCT measurement) AS measurements
FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY vehicle ORDER BY time_ns) AS session_no FROM spaced)
GROUP BY vehicle, session_no
