SELECT log_id, seq,
       CASE WHEN data IS NULL THEN 'malformed' WHEN data[-1] = list_sum(data[:-2]) % 256 THEN 'ok'
            ELSE 'mismatch' END AS status,
       data[1] AS command, data[-1] AS sent_checksum, (list_sum(data[:-2]) % 256)::INT AS computed_checksum
FROM messages LEFT JOIN (SELECT log_id, seq, data FROM byte_lists WHERE len(data) >= 2) USING (log_id, seq)
WHERE starts_with(topic, 'rs232/')
