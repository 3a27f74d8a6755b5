-- A key is given by the positions of its first and last column.
-- with: table_rows
WITH intended (table_name, one, other) AS (
    VALUES ('patients', 1, 1), ('diagnoses_icd', 2, 3), ('d_icd_diagnoses', 1, 2),
           ('labevents', 1, 1), ('d_labitems', 1, 1), ('drgcodes', 2, 3),
           ('procedures_icd', 2, 3), ('services', 2, 3)
), per_key AS (
    SELECT table_name, bool_and(cells[one] || cells[other] IS NOT NULL) AS whole,
           count(row_id) AS n, count(DISTINCT cells) AS variants
    FROM intended LEFT JOIN table_rows USING (table_name)
    GROUP BY table_name, cells[one], cells[other]
)
SELECT table_name, coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (whole) AS distinct_keys,
       count(*) FILTER (whole AND n > 1) AS repeated_keys,
       count(*) FILTER (whole AND variants > 1) AS conflicting_keys,
       null_key_rows = 0 AND repeated_keys = 0 AS is_key
FROM per_key GROUP BY table_name
