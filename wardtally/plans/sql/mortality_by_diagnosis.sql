-- with: stored_titles
WITH population AS (
    SELECT subject_id, count(dod) > 0 AS died FROM patients GROUP BY subject_id
), counts AS (
    SELECT icd_code, icd_version, count(DISTINCT subject_id) AS patients,
           count(DISTINCT subject_id) FILTER (died) AS deceased
    FROM diagnoses_icd JOIN population USING (subject_id)
    WHERE icd_code IS NOT NULL AND icd_version IS NOT NULL
    GROUP BY icd_code, icd_version
)
SELECT icd_code, icd_version, coalesce(title, 'Unknown') AS title, patients, deceased,
       100 * deceased / patients AS mortality_pct,
       deceased / patients * ((SELECT count(*) FROM population) - patients)
           / nullif((SELECT count(*) FROM population WHERE died) - deceased, 0) AS relative_risk
FROM counts LEFT JOIN stored_titles USING (icd_code, icd_version)
