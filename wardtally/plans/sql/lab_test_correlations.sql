-- with: lab_values
WITH cells AS (
    SELECT specimen_id, itemid, max(value) AS value
    FROM lab_values WHERE value IS NOT NULL GROUP BY specimen_id, itemid
)
SELECT a.itemid AS itemid_a, b.itemid AS itemid_b, count(*) AS specimens,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
           AS pearson
FROM cells a JOIN cells b ON a.specimen_id = b.specimen_id AND a.itemid < b.itemid
GROUP BY a.itemid, b.itemid HAVING count(*) >= 30
