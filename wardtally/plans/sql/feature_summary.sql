-- with: patient_features
WITH wanted AS (
    SELECT cohort, unnest(['anchor_age', 'total_diagnoses', 'total_visits']) AS measure
    FROM (VALUES ('all'), ('alive'), ('deceased')) cohorts (cohort)
), measured AS (
    SELECT cohort, measure, (CASE measure WHEN 'anchor_age' THEN anchor_age
                                          WHEN 'total_diagnoses' THEN total_diagnoses
                                          ELSE total_visits END)::DOUBLE AS value
    FROM wanted LEFT JOIN patient_features ON cohort IN ('all', if(is_deceased, 'deceased', 'alive'))
)
SELECT cohort, measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM measured GROUP BY cohort, measure
