-- with: grouped_patients, stored_titles
SELECT gender, age_band,
       (row_number() OVER (PARTITION BY gender, age_band
                           ORDER BY count(*) DESC, icd_code DESC, icd_version DESC))::INT AS rank,
       icd_code, icd_version, count(*) AS frequency, coalesce(min(title), 'Unknown') AS title
FROM (SELECT DISTINCT subject_id, gender, age_band FROM grouped_patients)
JOIN diagnoses_icd USING (subject_id) LEFT JOIN stored_titles USING (icd_code, icd_version)
WHERE icd_code IS NOT NULL AND icd_version IS NOT NULL
GROUP BY gender, age_band, icd_code, icd_version QUALIFY rank <= 10
