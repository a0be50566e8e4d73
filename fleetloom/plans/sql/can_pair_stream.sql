SELECT log_id, t.seq AS temp_seq, e.seq AS engine_seq, t.publish_time_ns, t.data[3] AS temperature,
       256 * e.data[1] + e.data[2] AS rpm, e.data[3] AS load_pct
FROM frames t JOIN frames e USING (log_id)
WHERE t.topic = 'can/0x001' AND e.topic = 'can/0x002' AND abs(t.publish_time_ns - e.publish_time_ns) <= 5000000
