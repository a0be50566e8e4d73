WITH starts AS (
    SELECT log_id, seq AS start_seq, integers['Mode'] AS flight_mode, raw_ns AS start_ns
    FROM valued_points WHERE msg_type = 'MODE' AND flight_mode IS NOT NULL
    QUALIFY flight_mode IS DISTINCT FROM lag(flight_mode) OVER (PARTITION BY log_id ORDER BY seq)
), segments AS (
    SELECT *, lead(start_ns) OVER (PARTITION BY log_id ORDER BY start_seq) AS end_ns FROM starts
), errors AS (
    SELECT log_id, seq, CASE WHEN msg_type = 'ATT' THEN numbers['Roll'] - numbers['DesRoll'] END AS off
    FROM valued_points
)
SELECT s.*, count(*) AS points, count(off) AS att_points, sqrt(avg(off * off)) AS roll_rms
FROM errors e ASOF JOIN segments s ON e.log_id = s.log_id AND e.seq >= s.start_seq
GROUP BY ALL
