-- with: stored_titles
SELECT a.icd_code, a.title AS title_9, b.title AS title_10,
       count(*) FILTER (d.icd_version = '9') AS diagnoses_9,
       count(*) FILTER (d.icd_version = '10') AS diagnoses_10
FROM stored_titles a JOIN stored_titles b ON a.icd_code = b.icd_code
LEFT JOIN diagnoses_icd d ON d.icd_code = a.icd_code
WHERE a.icd_version = '9' AND b.icd_version = '10'
GROUP BY a.icd_code, a.title, b.title
