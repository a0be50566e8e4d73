SELECT a.vehicle, a.topic AS topic_a, b.topic AS topic_b, count(*) AS samples,
       CASE WHEN count(DISTINCT a.value_raw) > 1 AND count(DISTINCT b.value_raw) > 1
            THEN corr(a.value_raw, b.value_raw) END AS correlation
FROM samples a JOIN samples b USING (log_id, publish_time_ns)
WHERE a.topic < b.topic
GROUP BY ALL HAVING count(*) >= 10
