WITH activity (subject_id, source, day) AS (
    SELECT subject_id, 'labevents', charttime::DATE FROM labevents
    UNION ALL SELECT subject_id, 'procedures_icd', chartdate FROM procedures_icd
    UNION ALL SELECT subject_id, 'services', transfertime::DATE FROM services
)
SELECT subject_id, source, dod, count(*) AS row_count, max(day) AS last_date,
       (max(day) - dod)::INT AS days_after
FROM activity
JOIN (SELECT subject_id, max(dod) AS dod FROM patients GROUP BY subject_id) USING (subject_id)
WHERE day > dod
GROUP BY subject_id, source, dod
