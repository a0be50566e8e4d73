SELECT topic, count(*) AS messages, count(*) FILTER (latency < 0) AS negative,
       min(latency) AS min_ns, avg(latency) AS mean_ns, max(latency) AS max_ns,
       list(latency ORDER BY latency)[(count(*) * 50 + 99) // 100] AS p50_ns,
       list(latency ORDER BY latency)[(count(*) * 95 + 99) // 100] AS p95_ns,
       list(latency ORDER BY latency)[(count(*) * 99 + 99) // 100] AS p99_ns
FROM messages GROUP BY topic
