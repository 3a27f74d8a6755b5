-- This holds as long as no row arrives after its day has closed.
-- with: lab_values
WITH days AS (
    SELECT charttime::DATE AS day, count(*) AS results, count(value) AS numeric_results
    FROM lab_values WHERE charttime IS NOT NULL GROUP BY day
), present AS (
    SELECT min(day) AS today FROM days d
    WHERE day >= (SELECT quantile_disc(charttime::DATE, 0.5) FROM labevents)
      AND NOT EXISTS (SELECT 1 FROM days later WHERE later.day - d.day BETWEEN 1 AND 90)
)
SELECT * FROM days WHERE (SELECT today FROM present) - day > 21
