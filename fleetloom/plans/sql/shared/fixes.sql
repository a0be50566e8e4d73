SELECT log_id, seq, vehicle, raw_ns, numbers['Lat'] AS lat, numbers['Lng'] AS lng, numbers['Alt'] AS alt
FROM valued_points
WHERE msg_type = 'GPS' AND numbers['Status'] >= 3 AND abs(lat) <= 90 AND abs(lng) <= 180
