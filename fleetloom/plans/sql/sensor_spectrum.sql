WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY log_id, topic ORDER BY publish_time_ns) - 1 AS place FROM samples
), terms AS (
    SELECT log_id, topic, place // 32 AS block_no, bin, min(publish_time_ns) AS start_ns,
           max(publish_time_ns) - min(publish_time_ns) AS span_ns,
           sqrt(sum(value_raw * cos(bin * place % 32 * pi() / 16)) ^ 2
                + sum(value_raw * sin(bin * place % 32 * pi() / 16)) ^ 2) AS magnitude
    FROM (SELECT *, unnest(range(1, 16)) AS bin FROM placed)
    GROUP BY ALL HAVING count(*) = 32 AND min(value_raw) < max(value_raw)
), peaks AS (
    SELECT * FROM terms QUALIFY magnitude >= (1 - 1e-9) * max(magnitude) OVER (PARTITION BY log_id, topic, block_no)
)
SELECT log_id, topic, block_no, start_ns, span_ns,
       min(bin) * 10 / 32 AS peak_hz, arg_min(magnitude, bin) / 16 AS amplitude
FROM peaks GROUP BY ALL
