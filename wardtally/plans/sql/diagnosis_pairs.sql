WITH recorded AS (
    SELECT *, count(*) OVER (PARTITION BY icd_code, icd_version) AS own,
           count(DISTINCT hadm_id) OVER () AS total
    FROM (SELECT DISTINCT hadm_id, icd_code, icd_version FROM diagnoses_icd)
    WHERE hadm_id IS NOT NULL AND icd_code IS NOT NULL AND icd_version IS NOT NULL
)
SELECT a.icd_code AS code_a, a.icd_version AS version_a,
       b.icd_code AS code_b, b.icd_version AS version_b,
       count(*) AS admissions, a.own AS admissions_a, b.own AS admissions_b,
       count(*) * a.total / (a.own * b.own) AS lift
FROM recorded a JOIN recorded b USING (hadm_id)
WHERE [a.icd_code, a.icd_version] < [b.icd_code, b.icd_version]
GROUP BY a.icd_code, a.icd_version, b.icd_code, b.icd_version, a.own, b.own, a.total
HAVING count(*) >= 2 AND 1000 * count(*) >= a.total
