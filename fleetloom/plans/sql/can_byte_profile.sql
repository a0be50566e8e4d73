WITH bytes AS (
    SELECT topic, byte_no, value,
           value != lag(value) OVER (PARTITION BY log_id, topic, byte_no ORDER BY publish_time_ns, seq) AS changed,
           count(*) OVER (PARTITION BY topic, byte_no, value) / count(*) OVER (PARTITION BY topic, byte_no) AS share
    FROM (SELECT *, unnest(range(8))::INT AS byte_no, unnest(data) AS value FROM frames)
)
SELECT topic, byte_no, count(*) AS frames, count(DISTINCT value)::INT AS distinct_values,
       min(value) AS min_value, max(value) AS max_value, first(value ORDER BY share DESC, value) AS top_value,
       avg(-log2(share)) AS entropy_bits, bit_or(value) & bit_or(255 - value) AS varying_bits,
       count(*) FILTER (changed) AS changes
FROM bytes GROUP BY ALL
