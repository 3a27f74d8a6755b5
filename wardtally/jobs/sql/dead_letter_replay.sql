-- with: split_lines, validate_diagnosis_lines
WITH replayed AS (
    SELECT file_name, line_no, stripped, first_try.error AS first_error, CASE
        WHEN len(stripped) < 5 THEN 'Expected 5 columns, got ' || len(stripped)
        WHEN NOT regexp_full_match(stripped[1], '[0-9]+') THEN 'Invalid subject_id'
        WHEN stripped[4] = '' THEN 'Missing icd_code'
        WHEN stripped[5] NOT IN ('9', '10') THEN 'Invalid icd_version: ' || stripped[5]
    END AS error
    FROM validate_diagnosis_lines first_try JOIN split_lines USING (file_name, line_no)
    WHERE source = 'diagnosis_lines' AND first_try.error IS NOT NULL
)
SELECT file_name, line_no, first_error,
       if(error IS NULL, stripped[1], NULL) AS subject_id,
       if(error IS NULL, stripped[4], NULL) AS icd_code,
       if(error IS NULL, stripped[5], NULL) AS icd_version,
       error
FROM replayed
