-- with: table_cells
SELECT table_name, column_name, data_type, count(value) AS non_null,
       count(row_id) - count(value) AS missing
FROM table_cells GROUP BY table_name, column_name, data_type
