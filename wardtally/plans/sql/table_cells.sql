-- Every cell of the stored tables as text. A column without cells has one row with a null row_id.
-- with: table_columns, table_rows
SELECT table_name, position, column_name, data_type, row_id, cells[position] AS value
FROM table_columns LEFT JOIN table_rows USING (table_name)
