-- The top-level keys of readable flight messages, but for the one that repeats the type.
SELECT log_id, seq, e.key AS field_name, e.type,
       CASE WHEN e.type LIKE '%BIGINT' THEN try_cast(e.value::VARCHAR AS BIGINT) END AS value_int,
       CASE WHEN e.type IN ('UBIGINT', 'DOUBLE') AND value_int IS NULL
            THEN e.value::VARCHAR::DOUBLE END AS value_double,
       CASE WHEN e.type = 'BOOLEAN' THEN e.value::BOOLEAN END AS value_bool,
       CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' END AS value_text
FROM flights, json_each(doc) e
WHERE e.key != 'mavpackettype'
QUALIFY e.id = max(e.id) OVER (PARTITION BY log_id, seq, e.key)
