WITH counted AS (
    SELECT column_name, min({'log_id': log_id, 'seq': seq, 'kind': kind, 'path': path}) AS head,
           count(DISTINCT kind) FILTER (kind != 'null') AS kinds, min(kind) FILTER (kind != 'null') AS a_kind,
           count(*) FILTER (kind = 'integer') AS integers, count(*) FILTER (kind = 'double') AS doubles,
           count(*) FILTER (kind = 'boolean') AS booleans, count(*) FILTER (kind = 'string') AS strings,
           count(*) FILTER (kind = 'null') AS null_count
    FROM leaves GROUP BY column_name
)
SELECT column_name, head.log_id AS first_log_id, head.seq AS first_seq,
       CASE head.kind WHEN 'double' THEN 'float64' WHEN 'boolean' THEN 'bool'
                      WHEN 'integer' THEN if(contains(head.path, 'data['), 'uint8', 'int32')
                      ELSE 'string' END AS first_type,
       CASE WHEN kinds = 1 THEN a_kind WHEN kinds = 2 AND booleans + strings = 0 THEN 'double'
            ELSE 'string' END AS wide_type,
       kinds > 1 AS conflict, integers, doubles, booleans, strings, null_count
FROM counted
