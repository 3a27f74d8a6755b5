-- with: table_cells
WITH typed AS (
    SELECT *, if(data_type IN ('bigint', 'int'), TRY_CAST(value AS BIGINT), NULL) AS number,
           if(data_type = 'timestamp_ntz', value[:19], value) AS text
    FROM table_cells
)
SELECT table_name, column_name, data_type, count(value) AS non_null,
       count(row_id) - count(value) AS missing,
       coalesce(100 * missing / nullif(count(row_id), 0), 0) AS missing_pct,
       count(DISTINCT value) AS distinct_values,
       coalesce(min(number)::VARCHAR, min(text)) AS min_value,
       coalesce(max(number)::VARCHAR, max(text)) AS max_value,
       (max(length(value)) FILTER (data_type = 'string'))::INT AS max_length
FROM typed GROUP BY table_name, column_name, data_type
