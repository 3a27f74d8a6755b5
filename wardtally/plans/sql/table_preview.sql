SELECT 'patients' AS table_name,
       (row_number() OVER (
           ORDER BY subject_id, gender, anchor_age, anchor_year, anchor_year_group, dod))::INT
           AS position,
       [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
FROM patients QUALIFY position <= 5
UNION ALL
SELECT 'diagnoses_icd',
       (row_number() OVER (ORDER BY subject_id, hadm_id, seq_num, icd_code, icd_version))::INT
           AS position,
       [UNPACK(COLUMNS(*)::VARCHAR)]
FROM diagnoses_icd QUALIFY position <= 5
UNION ALL
SELECT 'd_icd_diagnoses',
       (row_number() OVER (ORDER BY icd_code, icd_version, long_title))::INT AS position,
       [icd_code, icd_version, long_title]
FROM d_icd_diagnoses QUALIFY position <= 5
