WITH bumps AS (
    SELECT log_id, msg_type, time_ns - raw_ns AS bump, raw_ns < lag(raw_ns) OVER series AS backward,
           place - max(place) FILTER (time_ns = raw_ns) OVER series AS run
    FROM points WINDOW series AS (PARTITION BY log_id, msg_type ORDER BY seq)
)
SELECT log_id, msg_type, count(*) AS points, count(*) FILTER (bump > 0) AS bumped,
       count(*) FILTER (backward) AS backward, max(bump) AS max_bump_ns, avg(bump) AS mean_bump_ns,
       max(run) AS longest_run
FROM bumps GROUP BY ALL
