-- with: judged_lines
SELECT feed, 'Error: ' || error || ' | Line: ' || line AS entry
FROM judged_lines WHERE error IS NOT NULL
