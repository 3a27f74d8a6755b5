-- with: lab_values
WITH placed AS (
    SELECT time_bucket(INTERVAL 6 HOURS, charttime) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start,
           valuenum, value
    FROM lab_values WHERE charttime IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, count(*) AS results,
       count(*) FILTER (valuenum IS NULL) AS missing,
       count(*) FILTER (valuenum IS NOT NULL AND value IS NULL) AS non_numeric,
       100 * (missing + non_numeric) / count(*) AS unusable_pct
FROM placed GROUP BY window_start
