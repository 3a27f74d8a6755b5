-- with: dataset_rows
WITH parsed AS (
    SELECT *,
           [if(regexp_full_match(c, '\d+'), TRY_CAST(c AS BIGINT), NULL) FOR c IN cells[1:3]] AS ids,
           [if(strftime(TRY_CAST(c AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = c AND c >= '0001'
                   AND length(c) = 19, TRY_CAST(c AS TIMESTAMP), NULL)
            FOR c IN cells[6:7]] AS times,
           if(regexp_full_match(cells[8], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(TRY_CAST(cells[8] AS DOUBLE)), TRY_CAST(cells[8] AS DOUBLE), NULL)
               AS los
    FROM dataset_rows WHERE starts_with(dataset, 'icustays_')
)
SELECT dataset AS file_name, line_no, ids[1] AS subject_id, ids[2] AS hadm_id, ids[3] AS stay_id,
       cells[4] AS first_careunit, cells[5] AS last_careunit, times[1] AS intime,
       times[2] AS outtime, los,
       len(cells) <> 8 OR list_count(cells) > list_count(ids) + list_count(cells[4:5])
                                              + list_count(times) + list_count([los]) AS malformed
FROM parsed
