WITH used AS (
    SELECT icd_code, icd_version, count(*) AS diagnoses, count(DISTINCT subject_id) AS patients
    FROM diagnoses_icd ANTI JOIN d_icd_diagnoses USING (icd_code, icd_version)
    WHERE icd_code IS NOT NULL AND icd_version IS NOT NULL
    GROUP BY icd_code, icd_version
)
SELECT *,
       EXISTS (SELECT 1 FROM d_icd_diagnoses d
               WHERE d.icd_code = upper(trim(u.icd_code, ' '))
                 AND d.icd_version = trim(u.icd_version, ' ')) AS matches_when_cleaned,
       EXISTS (SELECT 1 FROM d_icd_diagnoses d
               WHERE d.icd_code = u.icd_code AND d.icd_version <> u.icd_version) AS in_other_version
FROM used u
