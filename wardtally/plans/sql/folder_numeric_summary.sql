-- The spread is taken around the mean, as that of long ids would otherwise lose digits.
-- with: dataset_columns, folder_schema_inference
WITH numbers AS (
    SELECT dataset, position, column_name, TRY_CAST(unnest(filled) AS DOUBLE) AS value
    FROM dataset_columns JOIN folder_schema_inference USING (dataset, position, column_name)
    WHERE inferred_type IN ('integer', 'decimal')
), centred AS (
    SELECT *, value - avg(value) OVER (PARTITION BY dataset, position) AS deviation
    FROM numbers WHERE isfinite(value)
)
SELECT dataset, position, column_name, count(*) AS n, avg(value) AS mean,
       stddev_samp(deviation) AS stddev, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       median(value) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM centred GROUP BY dataset, position, column_name
