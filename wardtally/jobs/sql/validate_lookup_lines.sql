-- with: split_lines
WITH judged AS (
    SELECT *, CASE
        WHEN len(fields) < 3 THEN 'Expected 3 columns, got ' || len(fields)
        WHEN fields[1] = '' THEN 'Missing icd_code'
        WHEN fields[2] NOT IN ('9', '10') THEN 'Invalid icd_version: ' || fields[2]
        WHEN fields[3] = '' THEN 'Missing long_title'
    END AS error
    FROM split_lines WHERE source = 'lookup_lines' AND line_no <> 1
)
SELECT file_name, line_no,
       if(error IS NULL, stripped[1], NULL) AS icd_code,
       if(error IS NULL, fields[2], NULL) AS icd_version,
       if(error IS NULL, stripped[3], NULL) AS long_title,
       error
FROM judged
