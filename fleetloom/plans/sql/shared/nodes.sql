-- Every value of every readable payload, at any depth. Of repeated keys only the last is followed.
WITH RECURSIVE walk AS (
    SELECT log_id, seq, NULL::VARCHAR AS path, []::UBIGINT[] AS trail, NULL::VARCHAR AS key, 'OBJECT' AS type,
           doc AS value
    FROM payloads WHERE readable
    UNION ALL
    SELECT log_id, seq,
           CASE WHEN w.type = 'ARRAY' THEN w.path || '[' || e.key || ']' ELSE concat_ws('/', w.path, e.key) END,
           list_append(trail, e.id), e.key, e.type, e.value
    FROM (SELECT * FROM walk WHERE type IN ('OBJECT', 'ARRAY')) w, json_each(w.value) e
    QUALIFY e.id = max(e.id) OVER (PARTITION BY log_id, seq, trail, e.key)
)
SELECT *,
       CASE WHEN type LIKE '%BIGINT' AND try_cast(value::VARCHAR AS BIGINT) IS NOT NULL THEN 'integer'
            WHEN type IN ('UBIGINT', 'DOUBLE') THEN 'double'
            WHEN type = 'VARCHAR' THEN 'string'
            ELSE lower(type) END AS kind,
       CASE WHEN kind IN ('integer', 'double') THEN value::VARCHAR::DOUBLE END AS number
FROM walk
