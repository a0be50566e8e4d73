SELECT vehicle, topic,
       publish_time_ns - (publish_time_ns % 5000000000 + 5000000000) % 5000000000 - back AS window_start_ns,
       count(*) AS messages, sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes,
       max(latency) AS max_latency_ns
FROM (SELECT *, unnest([0, 5000000000]) AS back FROM messages)
GROUP BY ALL
