-- with: validate_patient_lines
WITH stored AS (
    SELECT subject_id, gender, anchor_age AS age, dod FROM patients
    QUALIFY 1 = row_number() OVER (
        PARTITION BY subject_id
        ORDER BY dod DESC NULLS LAST, anchor_age DESC NULLS LAST, gender DESC NULLS LAST)
), storable AS (
    SELECT TRY_CAST(subject_id AS BIGINT) AS id, TRY_CAST(dod AS DATE) AS day, *
    FROM validate_patient_lines
    WHERE error IS NULL AND id IS NOT NULL
      AND (dod = '' OR (regexp_full_match(dod, '\d{4}-\d\d-\d\d') AND day >= DATE '0001-01-01'))
), latest AS (
    SELECT id AS subject_id, gender, age, day AS dod FROM storable
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC)
)
SELECT l.*, CASE
    WHEN s.subject_id IS NULL THEN 'inserted'
    WHEN l.gender = s.gender AND l.age = s.age AND l.dod IS NOT DISTINCT FROM s.dod THEN 'unchanged'
    ELSE 'updated' END AS action
FROM latest l LEFT JOIN stored s ON l.subject_id = s.subject_id
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN latest USING (subject_id)
