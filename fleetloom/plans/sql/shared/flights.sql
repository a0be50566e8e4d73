-- Each flight message once, with its log's tag, its raw time if usable, and its fields if readable.
SELECT m.*, nullif(vehicle, '') AS vehicle,
       msg_type IN ('FMT', 'FMTU', 'MULT', 'ISBD', 'ISBH') AS is_metadata,
       CASE WHEN abs(timestamp_s) < 9e9 THEN trunc(timestamp_s * 1e9)::BIGINT END AS raw_ns,
       CASE WHEN json_valid(fields_json) AND regexp_matches(fields_json, '^\s*\{')
             AND NOT regexp_matches(regexp_replace(fields_json, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
            THEN fields_json END::JSON AS doc
FROM (SELECT DISTINCT * FROM flight_messages) m LEFT JOIN log_files USING (log_id)
