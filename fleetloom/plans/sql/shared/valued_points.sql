-- Points with their fields as maps by name.
SELECT * FROM points LEFT JOIN (
    SELECT log_id, seq,
           map_from_entries(list((field_name, coalesce(value_double, value_int)))) AS numbers,
           map_from_entries(list((field_name, value_int))) AS integers,
           map_from_entries(list((field_name, value_text))) AS texts
    FROM flight_members GROUP BY ALL
) USING (log_id, seq)
