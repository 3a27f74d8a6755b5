-- with: numeric_lab_results
WITH samples AS (
    SELECT itemid, value, (year(charttime) + unnest([0, 1]))::INT AS year,
           unnest([true, false]) AS is_current
    FROM numeric_lab_results WHERE charttime IS NOT NULL
), shares AS (
    SELECT itemid, year,
           count(*) FILTER (is_current) OVER pair AS results,
           count(*) FILTER (NOT is_current) OVER pair AS previous_results,
           count(*) FILTER (is_current) OVER (pair ORDER BY value) AS at_most,
           count(*) FILTER (NOT is_current) OVER (pair ORDER BY value) AS previous_at_most
    FROM samples WINDOW pair AS (PARTITION BY itemid, year)
)
SELECT itemid, year, results, previous_results,
       max(abs(at_most / results - previous_at_most / previous_results)) AS distance
FROM shares WHERE results > 0 AND previous_results > 0
GROUP BY itemid, year, results, previous_results
