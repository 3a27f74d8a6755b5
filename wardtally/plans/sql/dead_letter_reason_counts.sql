-- with: judged_lines
SELECT feed, split_part(split_part(error, ':', 1), ',', 1) AS reason,
       count(*) AS refused_lines,
       count(DISTINCT file_name) AS files,
       100 * count(*) / max(feed_lines) AS refused_pct,
       min(line) AS example
FROM (SELECT *, count(*) OVER (PARTITION BY feed) AS feed_lines FROM judged_lines)
WHERE error IS NOT NULL
GROUP BY feed, reason
