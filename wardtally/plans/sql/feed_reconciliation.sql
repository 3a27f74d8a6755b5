-- with: judged_lines
WITH files AS (
    SELECT 'patients' AS feed, file_name FROM patient_lines
    UNION SELECT 'diagnoses', file_name FROM diagnosis_lines
    UNION SELECT 'lookup', file_name FROM lookup_lines
)
SELECT feed, file_name,
       count(line) AS data_lines,
       count(line) - count(error) AS valid_lines,
       count(error) AS refused_lines,
       coalesce(100 * count(error) / nullif(count(line), 0), 0) AS refused_pct,
       count(line) - count(DISTINCT line) AS repeated_lines
FROM files LEFT JOIN judged_lines USING (feed, file_name)
GROUP BY feed, file_name
