-- with: validate_diagnosis_lines, released_titles
SELECT file_name, line_no, subject_id, icd_code, icd_version, coalesce(title, 'Unknown') AS title
FROM validate_diagnosis_lines LEFT JOIN released_titles USING (icd_code, icd_version)
WHERE error IS NULL
