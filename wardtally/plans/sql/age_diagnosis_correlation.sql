-- with: patient_features
WITH points AS (
    SELECT unnest(['all', if(is_deceased, 'deceased', 'alive')]) AS cohort,
           anchor_age AS x, total_diagnoses AS y
    FROM patient_features WHERE anchor_age IS NOT NULL AND total_diagnoses IS NOT NULL
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY cohort ORDER BY x)
               + (count(*) OVER (PARTITION BY cohort, x) - 1) / 2 AS rank_x,
           rank() OVER (PARTITION BY cohort ORDER BY y)
               + (count(*) OVER (PARTITION BY cohort, y) - 1) / 2 AS rank_y
    FROM points
)
SELECT cohort, count(x) AS n,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), corr(rank_y, rank_x), NULL) AS spearman,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM (VALUES ('all'), ('alive'), ('deceased')) cohorts (cohort) LEFT JOIN ranked USING (cohort)
GROUP BY cohort
