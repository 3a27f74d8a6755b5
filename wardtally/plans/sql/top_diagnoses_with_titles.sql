-- with: stored_titles
SELECT (row_number() OVER (ORDER BY count(*) DESC, icd_code DESC, icd_version DESC))::INT AS rank,
       icd_code, icd_version, count(*) AS frequency, coalesce(min(title), 'Unknown') AS title,
       count(DISTINCT subject_id) AS patients
FROM diagnoses_icd LEFT JOIN stored_titles USING (icd_code, icd_version)
WHERE icd_code IS NOT NULL AND icd_version IS NOT NULL
GROUP BY icd_code, icd_version QUALIFY rank <= 10
