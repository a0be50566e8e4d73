WITH banded AS (
    SELECT vehicle, (256 * data[1] + data[2]) // 500 * 500 AS rpm_band, least(data[3], 100) // 10 * 10 AS load_band,
           lead(publish_time_ns, 1, publish_time_ns) OVER (PARTITION BY log_id ORDER BY publish_time_ns, seq)
               - publish_time_ns AS lasts
    FROM frames WHERE topic = 'can/0x002'
)
SELECT vehicle, rpm_band, load_band, count(*) AS frames, sum(least(lasts, 100000000))::BIGINT AS dwell_ns,
       dwell_ns / nullif(sum(dwell_ns) OVER (PARTITION BY vehicle), 0) AS share
FROM banded GROUP BY vehicle, rpm_band, load_band
