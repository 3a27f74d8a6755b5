-- with: split_lines
WITH parsed AS (
    SELECT *, ltrim(stripped[3], '+-0') AS age_digits, starts_with(stripped[3], '-') AS negative
    FROM split_lines WHERE source = 'patient_lines' AND line_no <> 1
), judged AS (
    SELECT *, CASE
        WHEN len(fields) < 6 THEN 'Expected 6 columns, got ' || len(fields)
        WHEN NOT regexp_full_match(fields[1], '[0-9]+') THEN 'Invalid subject_id'
        WHEN upper(stripped[2]) NOT IN ('M', 'F') THEN 'Invalid gender: ' || upper(stripped[2])
        WHEN NOT regexp_full_match(stripped[3], '[+-]?[0-9]+')
            THEN 'invalid literal for int() with base 10: ''' || fields[3] || ''''
        WHEN negative AND age_digits <> '' THEN 'Invalid age: -' || age_digits
        WHEN length(age_digits) > 3 OR TRY_CAST(age_digits AS INT) > 120
            THEN 'Invalid age: ' || age_digits
    END AS error
    FROM parsed
)
SELECT file_name, line_no,
       if(error IS NULL, fields[1], NULL) AS subject_id,
       if(error IS NULL, upper(stripped[2]), NULL) AS gender,
       if(error IS NULL, TRY_CAST('0' || age_digits AS INT), NULL) AS age,
       if(error IS NULL, stripped[6], NULL) AS dod,
       error
FROM judged
