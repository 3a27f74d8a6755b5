-- with: most_measured_results
WITH pools AS (
    SELECT label, count(*) AS n, list(value ORDER BY value) AS sorted, median(value) AS median
    FROM most_measured_results GROUP BY label
), levels AS (
    SELECT *, unnest(generate_series(1, greatest(1, floor(log2(n))::INT - 3)))::INT AS level
    FROM pools
), bounded AS (
    SELECT *, [
        sorted[floor(p)::INT + 1]
            + (sorted[ceil(p)::INT + 1] - sorted[floor(p)::INT + 1]) * (p - floor(p))
        FOR p IN [tail * (n - 1), (1 - tail) * (n - 1)]] AS bounds
    FROM (SELECT *, pow(0.5, level + 1) AS tail FROM levels)
)
SELECT label, level, n AS results, tail, bounds[1] AS lower_value, bounds[2] AS upper_value, median,
       (SELECT count(*) FROM unnest(sorted) AS pool (v) WHERE v NOT BETWEEN bounds[1] AND bounds[2])
           AS beyond,
       CASE WHEN bounds[1] > 0 THEN log10(bounds[1]) END AS log_lower,
       CASE WHEN bounds[2] > 0 THEN log10(bounds[2]) END AS log_upper
FROM bounded
