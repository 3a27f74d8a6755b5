-- with: judged_lines
SELECT feed, count(line) - count(error) AS valid_lines, count(error) AS refused_lines
FROM (VALUES ('patients'), ('diagnoses'), ('lookup')) feeds (feed)
LEFT JOIN judged_lines USING (feed)
GROUP BY feed
