SELECT log_id, seq, msg_type, raw_ns, time_ns FROM points
