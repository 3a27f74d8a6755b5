WITH RECURSIVE filed AS (
    SELECT DISTINCT subject_id, hadm_id FROM diagnoses_icd WHERE subject_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.subject_id AS one, b.subject_id AS other
    FROM filed a JOIN filed b USING (hadm_id)
), reach (subject_id, reached) AS (
    SELECT subject_id, subject_id FROM filed
    UNION SELECT subject_id, other FROM reach JOIN links ON one = reached
)
SELECT subject_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY subject_id
