-- with: readable_datasets, dataset_columns
WITH files AS (
    SELECT DISTINCT file_name AS dataset FROM folder_lines
    WHERE regexp_full_match(file_name, '[^,]*\.csv')
), gaps AS (
    SELECT dataset, sum(row_count - len(filled))::BIGINT AS missing_cells
    FROM dataset_columns GROUP BY dataset
)
SELECT dataset, header IS NOT NULL AS readable, row_count, len(header)::INT AS column_count,
       missing_cells,
       if(row_count = 0, 0, 100 * missing_cells / (row_count * len(header))) AS missing_pct,
       bytes / 1048576 AS size_mb
FROM files LEFT JOIN readable_datasets USING (dataset) LEFT JOIN gaps USING (dataset)
