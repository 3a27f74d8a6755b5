-- with: dataset_columns
WITH gaps AS (
    SELECT dataset, position, column_name, row_count - len(filled) AS missing_count,
           100 * missing_count / row_count AS missing_pct
    FROM dataset_columns WHERE len(filled) < row_count
)
SELECT (row_number() OVER (ORDER BY missing_pct DESC, dataset, position))::INT AS rank, *
FROM gaps QUALIFY rank <= 20
