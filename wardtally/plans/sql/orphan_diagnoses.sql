SELECT *, if(subject_id IS NULL, 'no_subject', 'unknown_subject') AS reason
FROM diagnoses_icd d WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.subject_id = d.subject_id)
