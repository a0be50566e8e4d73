SELECT log_id, seq, msg_type, raw_ns, time_ns, time_ns - raw_ns AS bump_ns FROM points
