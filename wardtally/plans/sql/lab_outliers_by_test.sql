-- with: numeric_lab_results
WITH spread AS (
    SELECT *, avg(value) OVER test AS centre,
           if(min(value) OVER test < max(value) OVER test, 3 * stddev_samp(value) OVER test, NULL)
               AS reach
    FROM numeric_lab_results WINDOW test AS (PARTITION BY itemid)
)
SELECT itemid, label, count(*) AS results, avg(value) AS mean, stddev_samp(value) AS stddev,
       count(*) FILTER (value < centre - reach) AS low_outliers,
       count(*) FILTER (value > centre + reach) AS high_outliers,
       count(DISTINCT subject_id) FILTER (abs(value - centre) > reach) AS patients_affected
FROM spread GROUP BY itemid, label
