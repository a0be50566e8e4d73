SELECT column_name,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind) WHEN count(number) = count(*) THEN 'double'
            ELSE 'string' END AS wide_type,
       count(*) AS cells, min(publish_time_ns) AS first_ns, max(publish_time_ns) AS last_ns
FROM leaves WHERE kind != 'null' GROUP BY column_name
