-- with: table_cells
WITH shapes AS (
    SELECT table_name, count(DISTINCT row_id) AS row_count, max(position)::INT AS column_count,
           count(row_id) - count(value) AS missing_cells,
           coalesce(100 * missing_cells / nullif(count(row_id), 0), 0) AS missing_pct,
           row_count - count(DISTINCT row_id) FILTER (value IS NULL) AS complete_rows,
           coalesce(sum(strlen(value)) FILTER (data_type = 'string'), 0) / 1048576 AS text_mb
    FROM table_cells GROUP BY table_name
)
SELECT table_name, (row_number() OVER (ORDER BY row_count DESC, table_name))::INT AS rank,
       * EXCLUDE (table_name)
FROM shapes
