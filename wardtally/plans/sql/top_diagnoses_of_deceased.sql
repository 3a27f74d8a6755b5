SELECT (row_number() OVER (ORDER BY count(*) DESC, long_title))::INT AS rank, long_title,
       count(*) AS frequency
FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
WHERE long_title IS NOT NULL
  AND subject_id IN (SELECT subject_id FROM patients WHERE dod IS NOT NULL)
GROUP BY long_title QUALIFY rank <= 10
