SELECT log_id, seq, column_name, publish_time_ns,
       CASE WHEN kind = 'integer' THEN value::VARCHAR::BIGINT END AS value_int,
       CASE WHEN kind = 'double' THEN number END AS value_double,
       CASE WHEN kind = 'boolean' THEN value::BOOLEAN END AS value_bool,
       CASE WHEN kind = 'string' THEN value ->> '$' END AS value_text
FROM leaves WHERE kind != 'null'
