WITH counters AS (
    SELECT *, 256 * data[1] + data[2] AS counter, 65536 AS modulus FROM frames WHERE topic = 'can/0x001'
    UNION ALL
    SELECT *, data[1], 256 FROM byte_lists WHERE topic = 'rs232/0x41' AND len(data) >= 2
), steps AS (
    SELECT *, lag(counter) OVER (PARTITION BY log_id, topic ORDER BY publish_time_ns, seq) AS previous_counter,
           (counter - previous_counter + modulus) % modulus AS step
    FROM counters
)
SELECT log_id, seq, topic, publish_time_ns, previous_counter, counter,
       CASE WHEN step = 0 THEN 'repeat' WHEN step <= modulus / 2 THEN 'gap' ELSE 'backward' END AS kind,
       CASE WHEN kind = 'gap' THEN step - 1 ELSE 0 END AS lost
FROM steps WHERE step != 1
