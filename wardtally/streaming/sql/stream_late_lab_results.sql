WITH timed AS (
    SELECT charttime::DATE::TIMESTAMP AS window_start,
           CASE WHEN storetime IS NULL OR storetime < window_start + INTERVAL 25 HOURS THEN 'on time'
                WHEN storetime < window_start + INTERVAL 48 HOURS THEN 'late'
                ELSE 'too late' END AS arrival
    FROM labevents WHERE charttime IS NOT NULL
)
SELECT window_start, count(*) FILTER (arrival = 'on time') AS on_time,
       count(*) FILTER (arrival = 'late') AS late_accepted,
       count(*) FILTER (arrival = 'too late') AS dropped, on_time + late_accepted AS results
FROM timed GROUP BY window_start
