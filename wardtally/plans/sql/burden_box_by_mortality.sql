-- with: patient_features
WITH measured AS (
    SELECT 'total_diagnoses' AS measure, is_deceased, total_diagnoses::DOUBLE AS value
    FROM patient_features
    UNION ALL SELECT 'total_visits', is_deceased, total_visits FROM patient_features
), boxed AS (
    SELECT *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.75) OVER box AS q3
    FROM measured WHERE value IS NOT NULL WINDOW box AS (PARTITION BY measure, is_deceased)
)
SELECT measure, is_deceased, count(*) AS n, q1, median(value) AS median, q3,
       least(q1, min(value) FILTER (value >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
       greatest(q3, max(value) FILTER (value <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
       count(*) FILTER (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM boxed GROUP BY measure, is_deceased, q1, q3
