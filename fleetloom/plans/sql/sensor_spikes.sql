SELECT log_id, seq, topic, publish_time_ns, value_raw, local_median,
       list_sort([abs(value - local_median) FOR value IN around])[6] AS local_mad
FROM (
    SELECT *, list(value_raw) OVER (PARTITION BY log_id, topic ORDER BY publish_time_ns, seq
                                    ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS around,
           list_sort(around)[6] AS local_median
    FROM readings
)
WHERE len(around) = 11 AND local_mad > 0 AND abs(value_raw - local_median) > 6 * local_mad
