-- with: numeric_lab_results, most_measured_results
WITH pools AS (
    SELECT 'top' AS scope, label, value FROM most_measured_results
    UNION ALL
    SELECT 'match', 'Potassium', value FROM numeric_lab_results WHERE label ILIKE '%potassium%'
), flagged AS (
    SELECT *, min(value) OVER pool < max(value) OVER pool
              AND abs(value - avg(value) OVER pool) > 3 * stddev_samp(value) OVER pool AS is_outlier
    FROM pools WINDOW pool AS (PARTITION BY scope, label)
)
SELECT scope, label, count(*) AS results, avg(value) AS mean, stddev_samp(value) AS stddev,
       median(value) AS median, count(*) FILTER (is_outlier) AS outliers
FROM flagged GROUP BY scope, label
