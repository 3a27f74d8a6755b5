SELECT hadm_id, (row_number() OVER history)::INT AS position, subject_id, transfertime,
       prev_service, curr_service, lag(curr_service) OVER history AS expected_service
FROM (SELECT DISTINCT * FROM services WHERE transfertime IS NOT NULL)
WINDOW history AS (
    PARTITION BY hadm_id
    ORDER BY transfertime, curr_service NULLS FIRST, prev_service NULLS FIRST, subject_id)
QUALIFY prev_service IS DISTINCT FROM expected_service
