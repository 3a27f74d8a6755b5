WITH cells AS (
    SELECT date_trunc('month', charttime)::DATE AS month_start,
           unnest(['hadm_id', 'order_provider_id', 'storetime', 'valuenum', 'valueuom', 'comments'])
               AS column_name,
           unnest([hadm_id IS NULL, order_provider_id IS NULL, storetime IS NULL, valuenum IS NULL,
                   valueuom IS NULL, comments IS NULL]) AS is_missing
    FROM labevents WHERE charttime IS NOT NULL
), months AS (
    SELECT month_start, column_name, count(*) AS row_count, count(*) FILTER (is_missing) AS missing
    FROM cells GROUP BY month_start, column_name
)
SELECT *, 100 * missing / row_count AS missing_pct,
       100 * sum(missing) OVER overall / sum(row_count) OVER overall AS overall_pct
FROM months WINDOW overall AS (PARTITION BY column_name)
