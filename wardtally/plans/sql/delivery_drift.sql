-- Every file is paired with itself and with each earlier one of its kind.
-- with: split_lines
WITH lines AS (
    SELECT * FROM split_lines WHERE regexp_full_match(file_name, '[^,]*\.csv')
), headers AS (
    SELECT source, file_name, [regexp_replace(fields[1], '^\x{FEFF}', '')] || fields[2:] AS header
    FROM lines WHERE line_no = 1 AND line NOT IN ('', chr(65279))
), named AS (
    SELECT *, generate_subscripts(header, 1)::INT AS position, unnest(header) AS column_name FROM headers
), cells AS (
    SELECT source, file_name, header, position,
           CASE WHEN fields[position] NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan',
                                              'None', '#N/A', '<NA>') THEN fields[position] END AS cell
    FROM named JOIN lines USING (source, file_name) WHERE line_no <> 1 AND line <> ''
), pools AS (
    SELECT source, n.file_name, position, c.file_name = n.file_name AS is_own,
           100.0 * (count(*) - count(cell)) / count(*) AS missing_pct,
           list_distinct(list(cell)) AS seen, CASE
        WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_or(regexp_matches(cell, '^0[0-9]')) THEN 'text'
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'decimal'
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
        ELSE 'text' END AS inferred_type
    FROM named n JOIN cells c USING (source, header, position) WHERE c.file_name <= n.file_name
    GROUP BY source, n.file_name, position, is_own
)
SELECT source, file_name AS dataset, position, column_name,
       own.missing_pct, earlier.missing_pct AS earlier_missing_pct,
       own.inferred_type, earlier.inferred_type AS earlier_type,
       coalesce(len(own.seen), 0) AS distinct_values,
       coalesce(len(list_distinct(list_concat(own.seen, earlier.seen))), 0)
           - coalesce(len(earlier.seen), 0) AS new_values
FROM named
LEFT JOIN (SELECT * FROM pools WHERE is_own) own USING (source, file_name, position)
LEFT JOIN (SELECT * FROM pools WHERE NOT is_own) earlier USING (source, file_name, position)
