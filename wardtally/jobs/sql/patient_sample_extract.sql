WITH chosen AS (
    SELECT subject_id FROM patients GROUP BY subject_id
    ORDER BY sha256(subject_id::VARCHAR) LIMIT 100
), counted AS (
    SELECT subject_id,
           (SELECT count(*) FROM patients WHERE subject_id = c.subject_id) AS patients,
           (SELECT count(*) FROM diagnoses_icd WHERE subject_id = c.subject_id) AS diagnoses_icd,
           (SELECT count(*) FROM labevents WHERE subject_id = c.subject_id) AS labevents,
           (SELECT count(*) FROM drgcodes WHERE subject_id = c.subject_id) AS drgcodes,
           (SELECT count(*) FROM procedures_icd WHERE subject_id = c.subject_id) AS procedures_icd,
           (SELECT count(*) FROM services WHERE subject_id = c.subject_id) AS services
    FROM chosen c
)
SELECT * FROM counted UNPIVOT (row_count FOR table_name IN (
    patients, diagnoses_icd, labevents, drgcodes, procedures_icd, services))
