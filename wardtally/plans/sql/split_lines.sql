-- Every delivered line with its fields, as written and stripped of Unicode white space.
WITH lines AS (
    SELECT 'patient_lines' AS source, * FROM patient_lines
    UNION ALL SELECT 'diagnosis_lines', * FROM diagnosis_lines
    UNION ALL SELECT 'lookup_lines', * FROM lookup_lines
    UNION ALL SELECT 'folder_lines', * FROM folder_lines
), split AS (
    SELECT *, CASE WHEN line = '' THEN []::VARCHAR[] ELSE [
        CASE WHEN starts_with(field, '"')
             THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)"?(.*)', 1), '""', '"')
                  || regexp_extract(field, '^"((?:[^"]|"")*)"?(.*)', 2)
             ELSE field END
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
    ] END AS fields
    FROM lines
)
SELECT *, [regexp_replace(field, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
           FOR field IN fields] AS stripped
FROM split
