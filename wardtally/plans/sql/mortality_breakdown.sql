-- with: grouped_patients
SELECT coalesce(gender, 'all') AS gender, coalesce(age_band, 'all') AS age_band,
       count(*) AS patients, count(*) - count(dod) AS alive, count(dod) AS deceased,
       100 * count(dod) / count(*) AS mortality_pct,
       min(age) AS min_age, max(age) AS max_age, avg(age) AS avg_age
FROM grouped_patients GROUP BY CUBE (gender, age_band) HAVING count(*) > 0
