-- with: patient_features, invalid_patient_rows, orphan_diagnoses
SELECT 'patient_rows' AS item, count(*)::DOUBLE AS figure FROM patients
UNION ALL SELECT 'diagnosis_rows', count(*) FROM diagnoses_icd
UNION ALL SELECT 'lookup_rows', count(*) FROM d_icd_diagnoses
UNION ALL SELECT 'invalid_gender', count(*) FROM invalid_patient_rows WHERE invalid_gender
UNION ALL SELECT 'invalid_age', count(*) FROM invalid_patient_rows WHERE invalid_age
UNION ALL SELECT 'orphan_diagnoses', count(*) FROM orphan_diagnoses
UNION ALL SELECT 'duplicate_patients', count(*) - count(DISTINCT p) FROM patients p
UNION ALL SELECT 'duplicate_diagnoses', count(*) - count(DISTINCT d) FROM diagnoses_icd d
UNION ALL SELECT 'deceased', count(dod) FROM patients
UNION ALL SELECT 'mean_age', avg(anchor_age) FROM patients
UNION ALL SELECT 'mean_diagnoses_alive', avg(total_diagnoses)
          FROM patient_features WHERE NOT is_deceased
UNION ALL SELECT 'mean_diagnoses_deceased', avg(total_diagnoses)
          FROM patient_features WHERE is_deceased
UNION ALL SELECT 'mean_visits_alive', avg(total_visits) FROM patient_features WHERE NOT is_deceased
UNION ALL SELECT 'mean_visits_deceased', avg(total_visits) FROM patient_features WHERE is_deceased
