-- Every data line of the three feeds with its raw text and its error, if any.
-- with: validate_patient_lines, validate_diagnosis_lines, validate_lookup_lines
SELECT 'patients' AS feed, file_name, line_no, line, error
FROM validate_patient_lines JOIN patient_lines USING (file_name, line_no)
UNION ALL
SELECT 'diagnoses', file_name, line_no, line, error
FROM validate_diagnosis_lines JOIN diagnosis_lines USING (file_name, line_no)
UNION ALL
SELECT 'lookup', file_name, line_no, line, error
FROM validate_lookup_lines JOIN lookup_lines USING (file_name, line_no)
