-- with: validate_diagnosis_lines
SELECT icd_code, icd_version, count(*) AS diagnoses, count(DISTINCT subject_id) AS patients,
       min(file_name) AS first_file, max(file_name) AS last_file
FROM validate_diagnosis_lines WHERE error IS NULL
GROUP BY icd_code, icd_version
