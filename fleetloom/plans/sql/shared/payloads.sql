-- Messages with their payload as JSON. DuckDB also admits NaN, infinities and trailing commas; standard JSON does not.
SELECT *, try(decode(payload)) AS text,
       CASE WHEN json_valid(text)
             AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
            THEN text END::JSON AS doc,
       coalesce(json_type(doc) = 'OBJECT', false) AS readable
FROM messages
