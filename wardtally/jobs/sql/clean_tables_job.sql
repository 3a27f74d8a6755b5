WITH people AS (
    SELECT subject_id, CASE
        WHEN row_number() OVER (PARTITION BY p) > 1 THEN 'duplicate'
        WHEN gender IS NULL OR gender NOT IN ('M', 'F') THEN 'invalid_gender'
        WHEN anchor_age < 0 OR anchor_age > 120 THEN 'invalid_age' END AS fault
    FROM patients p
), judged AS (
    SELECT subject_id, coalesce(fault, if(
        count(*) FILTER (fault IS NULL) OVER (PARTITION BY subject_id) > 1, 'conflict', 'clean')) AS outcome
    FROM people
), records(table_name, subject_id, itemid, copy) AS (
    SELECT 'diagnoses_icd', subject_id, NULL, row_number() OVER (PARTITION BY t) FROM diagnoses_icd t
    UNION ALL
    SELECT 'labevents', subject_id, itemid, row_number() OVER (PARTITION BY t) FROM labevents t
    UNION ALL
    SELECT 'drgcodes', subject_id, NULL, row_number() OVER (PARTITION BY t) FROM drgcodes t
    UNION ALL
    SELECT 'procedures_icd', subject_id, NULL, row_number() OVER (PARTITION BY t) FROM procedures_icd t
    UNION ALL
    SELECT 'services', subject_id, NULL, row_number() OVER (PARTITION BY t) FROM services t
), outcomes AS (
    SELECT 'patients' AS table_name, subject_id, outcome FROM judged
    UNION ALL
    SELECT table_name, subject_id, CASE
        WHEN copy > 1 THEN 'duplicate'
        WHEN subject_id IS NULL OR subject_id NOT IN (SELECT subject_id FROM patients) THEN 'orphan'
        WHEN subject_id NOT IN (SELECT subject_id FROM judged WHERE outcome = 'clean')
            THEN 'patient_quarantined'
        WHEN table_name = 'labevents' AND itemid NOT IN (SELECT itemid FROM d_labitems)
            THEN 'unknown_test'
        ELSE 'clean' END
    FROM records
)
SELECT table_name, outcome, count(*) AS row_count, count(DISTINCT subject_id) AS subjects
FROM outcomes GROUP BY table_name, outcome
