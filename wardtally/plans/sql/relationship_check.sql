-- A key is given by its position in the child and its width; in a parent it comes first.
-- with: table_rows
WITH declared (child_table, parent_table, position, width) AS (
    VALUES ('diagnoses_icd', 'patients', 1, 1), ('labevents', 'patients', 2, 1),
           ('drgcodes', 'patients', 1, 1), ('procedures_icd', 'patients', 1, 1),
           ('services', 'patients', 1, 1), ('labevents', 'd_labitems', 5, 1),
           ('diagnoses_icd', 'd_icd_diagnoses', 4, 2)
), children AS (
    SELECT child_table, parent_table, cells[position:position + width - 1] AS key,
           list_count(key) = width AS whole
    FROM declared JOIN table_rows ON table_name = child_table
), parents AS (
    SELECT DISTINCT child_table, parent_table, cells[1:width] AS key, true AS known
    FROM declared JOIN table_rows ON table_name = parent_table
)
SELECT child_table, parent_table, count(whole) AS child_rows,
       count(*) FILTER (NOT whole) AS null_key_rows,
       count(*) FILTER (whole AND known IS NULL) AS orphan_rows,
       count(DISTINCT key) FILTER (whole) AS child_keys,
       count(DISTINCT key) FILTER (whole AND known) AS matched_keys,
       matched_keys / nullif(child_keys, 0) AS containment,
       count(*) FILTER (known AND whole IS NULL) AS unused_parent_keys
FROM declared
LEFT JOIN (SELECT * FROM children FULL JOIN parents USING (child_table, parent_table, key))
    USING (child_table, parent_table)
GROUP BY child_table, parent_table
