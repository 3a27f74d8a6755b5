-- Each patient row with its gender class, plausible age and age band.
SELECT subject_id, dod, if(gender IN ('F', 'M'), gender, 'other') AS gender,
       if(anchor_age BETWEEN 0 AND 120, anchor_age, NULL) AS age,
       coalesce((age - age % 10) || '-' || (age - age % 10 + 9), 'unknown') AS age_band
FROM patients
