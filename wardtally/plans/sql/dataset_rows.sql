-- The rows of the drop folder's datasets, with missing cells as nulls.
-- with: split_lines
SELECT file_name AS dataset, line_no, line, [
    CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A',
                            '<NA>') THEN field END
    FOR field IN fields] AS cells
FROM split_lines
WHERE source = 'folder_lines' AND regexp_full_match(file_name, '[^,]*\.csv')
  AND line_no <> 1 AND line <> ''
