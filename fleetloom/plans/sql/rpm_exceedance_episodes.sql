WITH speeds AS (
    SELECT log_id, seq, publish_time_ns, 256 * data[1] + data[2] AS rpm,
           count(*) FILTER (rpm < 4800) OVER engine AS lulls, lead(seq) OVER engine IS NULL AS is_last
    FROM frames WHERE topic = 'can/0x002'
    WINDOW engine AS (PARTITION BY log_id ORDER BY publish_time_ns, seq)
), high AS (
    SELECT * FROM speeds QUALIFY max(rpm) OVER (PARTITION BY log_id, lulls ORDER BY publish_time_ns, seq) >= 5000
)
SELECT log_id, first(seq ORDER BY publish_time_ns, seq) AS start_seq, min(publish_time_ns) AS start_ns,
       max(publish_time_ns) AS end_ns, count(*) AS frames, max(rpm) AS peak_rpm, bool_or(is_last) AS unfinished
FROM high GROUP BY log_id, lulls
