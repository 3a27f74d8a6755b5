-- with: split_lines
WITH judged AS (
    SELECT *, CASE
        WHEN len(fields) < 5 THEN 'Expected 5 columns, got ' || len(fields)
        WHEN NOT regexp_full_match(fields[1], '[0-9]+') THEN 'Invalid subject_id'
        WHEN fields[4] = '' THEN 'Missing icd_code'
        WHEN fields[5] NOT IN ('9', '10') THEN 'Invalid icd_version: ' || fields[5]
    END AS error
    FROM split_lines WHERE source = 'diagnosis_lines' AND line_no <> 1
)
SELECT file_name, line_no,
       if(error IS NULL, fields[1], NULL) AS subject_id,
       if(error IS NULL, stripped[4], NULL) AS icd_code,
       if(error IS NULL, fields[5], NULL) AS icd_version,
       error
FROM judged
