WITH typed AS (
    SELECT *, coalesce(value_double, value_int) AS number,
           CASE WHEN value_int IS NOT NULL THEN 'integer' WHEN value_double IS NOT NULL THEN 'double'
                WHEN value_bool IS NOT NULL THEN 'boolean' ELSE 'string' END AS kind,
           first(kind) OVER (PARTITION BY msg_type, field_name ORDER BY log_id, seq) AS first_type
    FROM point_fields
)
SELECT msg_type, field_name, type_points, count(*) AS filled, first_type,
       count(*) FILTER (kind != first_type) AS clashes, min(number) AS min_value, max(number) AS max_value
FROM typed JOIN (SELECT msg_type, count(*) AS type_points FROM points GROUP BY msg_type) USING (msg_type)
GROUP BY ALL
