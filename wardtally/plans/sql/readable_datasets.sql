-- The datasets that have a header and no row wider than it.
-- with: split_lines, dataset_rows
SELECT file_name AS dataset, fields AS header, count(r.line) AS row_count,
       coalesce(sum(strlen(r.line)), 0) AS bytes
FROM split_lines h LEFT JOIN dataset_rows r ON r.dataset = h.file_name
WHERE source = 'folder_lines' AND regexp_full_match(file_name, '[^,]*\.csv')
  AND h.line_no = 1 AND h.line <> ''
GROUP BY file_name, fields
HAVING coalesce(max(len(cells)), 0) <= len(fields)
