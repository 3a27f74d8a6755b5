WITH filed AS (
    SELECT hadm_id, subject_id FROM diagnoses_icd
    UNION SELECT hadm_id, subject_id FROM procedures_icd
    UNION SELECT hadm_id, subject_id FROM labevents
    UNION SELECT hadm_id, subject_id FROM drgcodes
    UNION SELECT hadm_id, subject_id FROM services
), a AS (
    SELECT hadm_id, min(subject_id) AS subject_id, count(subject_id) AS subjects
    FROM filed WHERE hadm_id IS NOT NULL GROUP BY hadm_id
)
SELECT *,
       (SELECT count(*) FROM diagnoses_icd WHERE hadm_id = a.hadm_id) AS diagnoses,
       (SELECT count(*) FROM procedures_icd WHERE hadm_id = a.hadm_id) AS procedures,
       (SELECT count(*) FROM labevents WHERE hadm_id = a.hadm_id) AS lab_results,
       (SELECT count(*) FROM services WHERE hadm_id = a.hadm_id) AS service_rows,
       (SELECT max(drg_severity) FROM drgcodes WHERE hadm_id = a.hadm_id) AS max_severity,
       (SELECT curr_service FROM services
        WHERE hadm_id = a.hadm_id AND transfertime IS NOT NULL AND curr_service IS NOT NULL
        ORDER BY transfertime, curr_service LIMIT 1) AS first_service,
       (SELECT min(charttime) FROM labevents WHERE hadm_id = a.hadm_id) AS first_lab_time,
       (SELECT max(charttime) FROM labevents WHERE hadm_id = a.hadm_id) AS last_lab_time
FROM a
