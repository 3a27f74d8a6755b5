-- with: lab_values
SELECT itemid, regexp_replace(valuenum, '[0-9]+', '#', 'g') AS shape, count(*) AS row_count,
       min(valuenum) AS example, 100 * count(*) / max(test_rows) AS test_pct
FROM (SELECT *, count(*) OVER (PARTITION BY itemid) AS test_rows FROM lab_values)
WHERE valuenum IS NOT NULL AND value IS NULL
GROUP BY itemid, shape
