WITH extent AS (
    SELECT if(min(anchor_age) = max(anchor_age), 0.5, 0)::DOUBLE AS margin,
           min(anchor_age) - margin AS lo, max(anchor_age) + margin AS hi,
           avg(anchor_age) AS mean_age
    FROM patients HAVING count(anchor_age) > 0
)
SELECT bin, lo + bin * (hi - lo) / 15 AS bin_start, lo + (bin + 1) * (hi - lo) / 15 AS bin_end,
       (SELECT count(*) FROM patients
        WHERE 15 * (anchor_age - lo) >= bin * (hi - lo)
          AND (15 * (anchor_age - lo) < (bin + 1) * (hi - lo) OR bin = 14)) AS patients,
       mean_age
FROM (SELECT *, unnest(range(15))::INT AS bin FROM extent)
