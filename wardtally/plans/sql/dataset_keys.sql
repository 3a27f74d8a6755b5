-- The first column of each key name in the readable datasets.
-- with: dataset_columns
SELECT dataset, column_name AS key_column, row_count, filled
FROM dataset_columns
WHERE ends_with(column_name, '_id') OR ends_with(column_name, 'itemid') OR column_name = 'icd_code'
QUALIFY position = min(position) OVER (PARTITION BY dataset, column_name)
