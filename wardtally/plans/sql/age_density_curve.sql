WITH extent AS (
    SELECT count(anchor_age) AS n, min(anchor_age)::DOUBLE AS lo, max(anchor_age)::DOUBLE AS hi,
           stddev_samp(anchor_age) * pow(greatest(n, 1), -0.2) AS h,
           list(anchor_age) FILTER (anchor_age IS NOT NULL) AS ages
    FROM patients HAVING min(anchor_age) < max(anchor_age)
), grid AS (
    SELECT *, lo + point * (hi - lo) / 199 AS age
    FROM (SELECT *, unnest(range(200))::INT AS point FROM extent)
)
SELECT point, age,
       list_avg([exp(-pow((age - x) / h, 2) / 2) / (h * sqrt(2 * pi())) FOR x IN ages]) AS density,
       density * n * (hi - lo) / 15 AS scaled_count
FROM grid
