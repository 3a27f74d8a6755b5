-- One title per diagnosis in the stored code dictionary.
SELECT icd_code, icd_version, min(long_title) AS title
FROM d_icd_diagnoses GROUP BY icd_code, icd_version
