-- with: dataset_keys
SELECT dataset, key_column, count(*) OVER (PARTITION BY key_column) AS datasets_with_key,
       len(list_distinct(filled)) AS distinct_values,
       row_count > 0 AND distinct_values = row_count AS is_unique
FROM dataset_keys
