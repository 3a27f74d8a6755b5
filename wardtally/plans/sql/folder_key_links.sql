-- with: dataset_keys, readable_datasets
WITH held AS (
    SELECT min(dataset) AS table_name, key_column, count(*) AS deliveries,
           list_distinct(flatten(list(filled))) AS keys,
           len(keys) > 0 AND 10 * len(keys) >= 9 * sum(k.row_count) AS identifies
    FROM dataset_keys k JOIN readable_datasets USING (dataset) GROUP BY header, key_column
), links AS (
    SELECT c.table_name, key_column, p.table_name AS parent,
           len(c.keys) + len(p.keys) - len(list_distinct(c.keys || p.keys)) AS shared_values
    FROM held c JOIN held p USING (key_column)
    WHERE p.identifies AND len(c.keys) > 0 AND 10 * shared_values >= 9 * len(c.keys)
      AND (NOT c.identifies OR len(p.keys) > len(c.keys)
           OR len(p.keys) = len(c.keys) AND p.table_name < c.table_name)
    QUALIFY 1 = row_number()
        OVER (PARTITION BY c.table_name, key_column ORDER BY shared_values DESC, p.table_name)
)
SELECT table_name, key_column, deliveries, len(keys) AS distinct_values, parent, shared_values,
       shared_values / len(keys) AS containment,
       CASE WHEN parent IS NULL THEN 'no parent' WHEN identifies THEN 'one-to-one'
            ELSE 'one-to-many' END AS relationship
FROM held LEFT JOIN links USING (table_name, key_column)
