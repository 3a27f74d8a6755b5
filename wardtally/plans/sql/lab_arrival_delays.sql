WITH delays AS (
    SELECT date_trunc('month', charttime)::DATE AS month_start,
           floor((epoch(date_trunc('second', storetime)) - epoch(date_trunc('second', charttime))) / 60)
               AS minutes
    FROM labevents WHERE charttime IS NOT NULL AND storetime IS NOT NULL
)
SELECT month_start, count(*) AS results, count(*) FILTER (minutes < 0) AS before_draw,
       median(minutes) AS median_minutes, quantile_cont(minutes, 0.99) AS p99_minutes,
       max(minutes) AS max_minutes
FROM delays GROUP BY month_start
