WITH activity (kind, event_time) AS (
    SELECT 'lab', coalesce(charttime, storetime) FROM labevents
    UNION ALL SELECT 'procedure', chartdate::TIMESTAMP FROM procedures_icd
    UNION ALL SELECT 'transfer', transfertime FROM services
)
SELECT event_time::DATE::TIMESTAMP AS window_start, count(*) FILTER (kind = 'lab') AS lab_results,
       count(*) FILTER (kind = 'procedure') AS procedures,
       count(*) FILTER (kind = 'transfer') AS transfers,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM activity WHERE event_time IS NOT NULL GROUP BY window_start
