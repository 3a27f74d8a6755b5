-- with: table_columns, table_rows
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_rows,
       row_count - distinct_rows AS duplicate_rows, count(*) FILTER (copies > 1) AS repeated_groups,
       coalesce(max(copies), 0) AS max_copies
FROM (SELECT DISTINCT table_name FROM table_columns)
LEFT JOIN (SELECT table_name, count(*) AS copies FROM table_rows GROUP BY table_name, cells)
    USING (table_name)
GROUP BY table_name
