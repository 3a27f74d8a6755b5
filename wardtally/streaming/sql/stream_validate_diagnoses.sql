-- with: titled_diagnoses_load, judged_lines
SELECT file_name, line_no, 'valid' AS sink, subject_id, icd_code, icd_version, title
FROM titled_diagnoses_load
UNION ALL BY NAME
SELECT file_name, line_no, 'dead_letter' AS sink, 'Error: ' || error || ' | Line: ' || line AS entry
FROM judged_lines WHERE feed = 'diagnoses' AND error IS NOT NULL
