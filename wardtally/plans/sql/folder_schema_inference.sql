-- with: dataset_columns
SELECT dataset, position, column_name, CASE
    WHEN len(filled) = 0 THEN 'empty'
    WHEN list_bool_or([regexp_matches(v, '^0[0-9]') FOR v IN filled]) THEN 'text'
    WHEN list_bool_and([regexp_full_match(v, '[+-]?[0-9]+') FOR v IN filled]) THEN 'integer'
    WHEN list_bool_and([regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                        FOR v IN filled]) THEN 'decimal'
    WHEN list_bool_and([lower(v) IN ('true', 'false') FOR v IN filled]) THEN 'boolean'
    ELSE 'text' END AS inferred_type,
    len(filled) AS non_missing
FROM dataset_columns
