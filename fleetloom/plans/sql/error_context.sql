SELECT e.log_id, e.seq, e.raw_ns, e.integers['Subsys'] AS subsystem, e.integers['ECode'] AS error_code,
       count(c.seq) AS context_points,
       min(c.numbers['Volt']) FILTER (c.msg_type = 'BAT') AS min_volt,
       max(c.numbers['VibeZ']) FILTER (c.msg_type = 'VIBE') AS max_vibe,
       min(c.numbers['NSats']) FILTER (c.msg_type = 'GPS') AS min_sats
FROM (SELECT * FROM valued_points WHERE msg_type = 'ERR') e
LEFT JOIN (SELECT * FROM valued_points WHERE msg_type != 'ERR') c
       ON c.log_id = e.log_id AND c.raw_ns BETWEEN e.raw_ns - 5000000000 AND e.raw_ns
GROUP BY ALL
