WITH times AS (
    SELECT subject_id, charttime,
           lag(charttime) OVER (PARTITION BY subject_id ORDER BY charttime) AS previous
    FROM labevents WHERE charttime IS NOT NULL GROUP BY subject_id, charttime
), numbered AS (
    SELECT *, count(*) FILTER (charttime > previous + INTERVAL 30 MINUTES)
                  OVER (PARTITION BY subject_id ORDER BY charttime) AS pauses
    FROM times
)
SELECT subject_id, min(charttime) AS session_start,
       max(charttime) + INTERVAL 30 MINUTES AS session_end, count(*) AS results,
       count(DISTINCT specimen_id) AS specimens
FROM labevents JOIN numbered USING (subject_id, charttime) GROUP BY subject_id, pauses
