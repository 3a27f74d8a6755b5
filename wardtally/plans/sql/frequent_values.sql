-- with: table_cells
SELECT table_name, column_name,
       (row_number() OVER (of_column ORDER BY count(*) DESC, value))::INT AS rank,
       value, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER of_column AS row_pct
FROM table_cells WHERE data_type = 'string' AND value IS NOT NULL
GROUP BY table_name, column_name, value
WINDOW of_column AS (PARTITION BY table_name, column_name)
QUALIFY rank <= 10
