-- with: lab_values
SELECT charttime::DATE::TIMESTAMP AS window_start, itemid,
       window_start + INTERVAL 1 DAY AS window_end, count(*) AS results,
       count(value) AS numeric_results, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean
FROM lab_values WHERE charttime IS NOT NULL GROUP BY window_start, itemid
