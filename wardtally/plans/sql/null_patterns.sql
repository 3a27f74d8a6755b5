-- with: table_cells
WITH patterns AS (
    SELECT table_name,
           coalesce(string_agg(column_name ORDER BY position) FILTER (value IS NULL), '') AS pattern,
           (count(*) - count(value))::INT AS null_columns
    FROM table_cells WHERE row_id IS NOT NULL GROUP BY table_name, row_id
)
SELECT table_name, pattern, null_columns, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS row_pct
FROM patterns GROUP BY table_name, pattern, null_columns
