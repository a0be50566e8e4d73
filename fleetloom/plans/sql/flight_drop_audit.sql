WITH keys AS (
    SELECT log_id, seq, count(*) FILTER (type NOT IN ('NULL', 'ARRAY', 'OBJECT')) AS kept,
           count(*) FILTER (type = 'NULL') AS nulls, count(*) FILTER (type IN ('ARRAY', 'OBJECT')) AS nested
    FROM flight_members JOIN points USING (log_id, seq) GROUP BY ALL
)
SELECT log_id, count(*) AS messages, count(*) FILTER (is_metadata) AS skipped_meta,
       count(*) FILTER (NOT is_metadata AND raw_ns IS NULL) AS no_time,
       count(raw_ns) FILTER (NOT is_metadata) AS points,
       count(raw_ns) FILTER (NOT is_metadata AND doc IS NULL) AS unreadable,
       coalesce(sum(kept), 0)::BIGINT AS kept_fields, coalesce(sum(nulls), 0)::BIGINT AS null_fields,
       coalesce(sum(nested), 0)::BIGINT AS nested_fields,
       count(raw_ns) FILTER (NOT is_metadata AND coalesce(kept, 0) = 0) AS placeholders
FROM flights LEFT JOIN keys USING (log_id, seq)
GROUP BY log_id
