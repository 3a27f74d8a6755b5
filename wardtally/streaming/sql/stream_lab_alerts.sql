-- with: numeric_lab_results
WITH results AS (
    SELECT *, date_trunc('month', charttime) AS month
    FROM numeric_lab_results WHERE charttime IS NOT NULL
), baselines AS (
    SELECT m.itemid, m.month, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev
    FROM (SELECT DISTINCT itemid, month FROM results) m
    JOIN results earlier ON earlier.itemid = m.itemid AND earlier.month < m.month
    GROUP BY m.itemid, m.month HAVING count(*) >= 30 AND min(value) < max(value)
)
SELECT labevent_id, subject_id, itemid, charttime, value, if(value < mean, 'low', 'high') AS side,
       n AS baseline_results
FROM results JOIN baselines USING (itemid, month) WHERE abs(value - mean) > 3 * stddev
