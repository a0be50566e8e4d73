SELECT log_id, topic, count(*) AS pairs, sum(x * y) / sum(x * x) AS alpha, abs(alpha - 0.1) > 0.01 AS misconfigured
FROM (SELECT log_id, topic, value_raw - before AS x, value_filtered - before AS y FROM filter_steps)
GROUP BY log_id, topic HAVING count(*) >= 5 AND bool_or(x != 0)
