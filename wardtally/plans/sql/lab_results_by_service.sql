-- with: lab_values
WITH attributed AS (
    SELECT *, coalesce((
        SELECT curr_service FROM services s
        WHERE s.hadm_id = l.hadm_id AND transfertime <= charttime AND curr_service IS NOT NULL
        ORDER BY transfertime DESC, curr_service DESC LIMIT 1), 'unassigned') AS service
    FROM lab_values l
)
SELECT service, itemid, count(*) AS results, count(value) AS numeric_results,
       min(value) AS min_value, max(value) AS max_value, count(DISTINCT subject_id) AS patients
FROM attributed GROUP BY service, itemid
