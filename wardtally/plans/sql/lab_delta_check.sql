-- with: numeric_lab_results
SELECT labevent_id, subject_id, itemid, charttime, value,
       lag(charttime) OVER series AS previous_charttime, lag(value) OVER series AS previous_value
FROM numeric_lab_results WHERE charttime IS NOT NULL
WINDOW series AS (PARTITION BY subject_id, itemid ORDER BY charttime, labevent_id, value)
QUALIFY abs(value - previous_value) > 3 * stddev_samp(value) OVER (PARTITION BY itemid)
