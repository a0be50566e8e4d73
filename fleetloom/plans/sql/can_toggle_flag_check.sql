WITH ticks AS (
    SELECT log_id, publish_time_ns, if(arg_max(data[2], seq) % 2 = 0, 170, 85) AS due
    FROM frames WHERE topic = 'can/0x001' GROUP BY ALL
)
SELECT log_id, topic, count(*) AS frames, count(*) FILTER (data[5] NOT IN (170, 85)) AS invalid,
       count(*) FILTER (data[5] IN (170, 85) AND due IS NULL) AS unpaired,
       count(*) FILTER (data[5] = due) AS correct, count(*) FILTER (data[5] = 255 - due) AS wrong
FROM frames LEFT JOIN ticks USING (log_id, publish_time_ns)
WHERE topic NOT IN ('can/0x001', 'can/0x002')
GROUP BY ALL
