-- with: table_cells
WITH held AS (
    SELECT table_name, column_name, data_type, value, count(*) OVER of_column AS size,
           max(count(*)) OVER of_column = 1 AS is_unique
    FROM table_cells WHERE data_type IN ('bigint', 'string') AND value IS NOT NULL
    GROUP BY table_name, column_name, data_type, value
    WINDOW of_column AS (PARTITION BY table_name, column_name)
)
SELECT c.table_name AS child_table, c.column_name AS child_column,
       p.table_name AS parent_table, p.column_name AS parent_column,
       c.size AS child_values, p.size AS parent_values, count(*) AS shared_values,
       count(*) / c.size AS containment, p.is_unique AS parent_unique
FROM held c JOIN held p USING (data_type, value)
WHERE c.table_name <> p.table_name
GROUP BY c.table_name, c.column_name, p.table_name, p.column_name, c.size, p.size, p.is_unique
HAVING 10 * count(*) >= 9 * c.size
