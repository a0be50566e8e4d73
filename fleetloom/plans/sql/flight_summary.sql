WITH hops AS (
    SELECT log_id, alt,
           2 * 6371000 * asin(sqrt(
               sin(radians(lat - lag(lat) OVER track) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(lag(lat) OVER track)) * sin(radians(lng - lag(lng) OVER track) / 2) ^ 2
           )) AS metres
    FROM fixes WINDOW track AS (PARTITION BY log_id ORDER BY seq)
), draws AS (
    SELECT log_id, numbers['Volt'] * numbers['Curr'] AS watts, (watts + lag(watts) OVER battery) / 2 AS mean_watts,
           timestamp_s - lag(timestamp_s) OVER battery AS rise
    FROM valued_points WHERE msg_type = 'BAT' AND watts IS NOT NULL
    WINDOW battery AS (PARTITION BY log_id ORDER BY seq)
)
SELECT log_id, vehicle, duration_s, coalesce(fix_count, 0) AS fixes, coalesce(metres, 0) AS distance_m, max_alt,
       coalesce(joules, 0) / 3600 AS energy_wh
FROM (
    SELECT log_id, vehicle, max(timestamp_s) - min(timestamp_s) AS duration_s
    FROM flights WHERE raw_ns IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
    SELECT log_id, count(*) AS fix_count, sum(metres) AS metres, max(alt) AS max_alt FROM hops GROUP BY log_id
) USING (log_id)
LEFT JOIN (
    SELECT log_id, sum(mean_watts * rise) AS joules FROM draws WHERE rise BETWEEN 0 AND 5 GROUP BY log_id
) USING (log_id)
