-- with: patient_features
SELECT anchor_age, total_diagnoses, is_deceased, count(*) AS patients
FROM patient_features WHERE anchor_age IS NOT NULL AND total_diagnoses IS NOT NULL
GROUP BY anchor_age, total_diagnoses, is_deceased
