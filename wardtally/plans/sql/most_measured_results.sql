-- The numeric results of the five labels that have the most.
-- with: numeric_lab_results
SELECT * FROM numeric_lab_results WHERE label IN (
    SELECT label FROM numeric_lab_results WHERE label IS NOT NULL
    GROUP BY label ORDER BY count(*) DESC, label LIMIT 5)
