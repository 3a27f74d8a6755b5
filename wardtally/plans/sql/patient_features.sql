SELECT p.*, total_diagnoses, total_visits, dod IS NOT NULL AS is_deceased
FROM patients p LEFT JOIN (
    SELECT subject_id, count(*) AS total_diagnoses, count(DISTINCT hadm_id) AS total_visits
    FROM diagnoses_icd GROUP BY subject_id) USING (subject_id)
