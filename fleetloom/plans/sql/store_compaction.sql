SELECT measurement,
       DATE '1970-01-01' + (time_ns // 86400000000000 - (time_ns % 86400000000000 < 0)::INT)::INT AS point_day,
       count(*) FILTER (NOT kept) AS rows_before, count(*) FILTER (kept) AS rows_after,
       min(time_ns) FILTER (kept) AS first_ns, max(time_ns) FILTER (kept) AS last_ns,
       max(write_id) FILTER (kept) AS last_write_id
FROM (SELECT *, false AS kept FROM point_writes UNION ALL SELECT *, true FROM cells)
GROUP BY ALL
