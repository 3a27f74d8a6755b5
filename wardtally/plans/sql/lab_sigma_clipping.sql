-- with: numeric_lab_results
WITH RECURSIVE steps (itemid, results, rounds, kept) AS (
    SELECT itemid, count(*), 0, list(value) FROM numeric_lab_results GROUP BY itemid
    UNION ALL
    SELECT itemid, results, rounds + 1, [v FOR v IN kept IF abs(v - centre) <= reach]
    FROM (SELECT *, list_avg(kept) AS centre, 3 * list_stddev_samp(kept) AS reach FROM steps)
    WHERE list_min(kept) < list_max(kept)
      AND greatest(list_max(kept) - centre, centre - list_min(kept)) > reach
)
SELECT itemid, results, len(kept) AS kept, rounds, list_avg(kept) AS mean,
       list_stddev_samp(kept) AS stddev, list_min(kept) AS min_value, list_max(kept) AS max_value
FROM steps QUALIFY rounds = max(rounds) OVER (PARTITION BY itemid)
