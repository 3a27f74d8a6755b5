-- with: numeric_lab_results
SELECT itemid, coalesce(valueuom, 'unknown') AS unit, count(*) AS results, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       median(value) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max_value,
       row_number() OVER (PARTITION BY itemid ORDER BY count(*) DESC, unit) = 1 AS is_main_unit
FROM numeric_lab_results GROUP BY itemid, unit
