-- with: patient_features
SELECT * EXCLUDE (is_deceased), month(dod)::INT AS death_month
FROM patient_features WHERE is_deceased
