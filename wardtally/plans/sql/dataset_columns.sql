-- Each column of the readable datasets with the list of its values that are not missing.
-- with: readable_datasets, dataset_rows
WITH named AS (
    SELECT dataset, row_count, generate_subscripts(header, 1)::INT AS position,
           unnest(header) AS column_name
    FROM readable_datasets
)
SELECT dataset, row_count, position, column_name,
       coalesce(list(cells[position]) FILTER (cells[position] IS NOT NULL), []) AS filled
FROM named LEFT JOIN dataset_rows USING (dataset)
GROUP BY dataset, row_count, position, column_name
