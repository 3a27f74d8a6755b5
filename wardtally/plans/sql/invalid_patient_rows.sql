SELECT subject_id, gender, anchor_age,
       gender IS NULL OR gender NOT IN ('M', 'F') AS invalid_gender,
       coalesce(anchor_age < 0 OR anchor_age > 120, false) AS invalid_age
FROM patients WHERE invalid_gender OR invalid_age
