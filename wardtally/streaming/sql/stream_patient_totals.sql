-- with: validate_patient_lines
SELECT gender, count(*) AS patients, count(*) FILTER (dod = '') AS alive,
       count(*) FILTER (dod <> '') AS deceased, min(age) AS min_age, max(age) AS max_age,
       avg(age) AS avg_age, 100 * deceased / count(*) AS mortality_pct
FROM validate_patient_lines WHERE error IS NULL GROUP BY gender
