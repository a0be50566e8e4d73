WITH reported AS (
    SELECT vehicle, texts['Name'] AS param_name, numbers['Value'] AS param_value, raw_ns, log_id, seq,
           param_value IS DISTINCT FROM lag(param_value) OVER (
               PARTITION BY vehicle, param_name ORDER BY raw_ns, log_id, seq) AS changed
    FROM valued_points
    WHERE msg_type = 'PARM' AND vehicle IS NOT NULL AND param_name IS NOT NULL AND param_value IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (changed)
              OVER (PARTITION BY vehicle, param_name ORDER BY raw_ns, log_id, seq) AS version_no
    FROM reported
)
SELECT vehicle, param_name, version_no, param_value, min(raw_ns) AS valid_from_ns,
       lead(valid_from_ns) OVER (PARTITION BY vehicle, param_name ORDER BY version_no) AS valid_to_ns,
       count(*) AS reports
FROM numbered GROUP BY vehicle, param_name, version_no, param_value
