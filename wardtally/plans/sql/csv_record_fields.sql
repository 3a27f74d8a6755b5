-- Each file is put together as one text and cut into records by a single pattern.
-- with: split_lines
WITH files AS (
    SELECT source, file_name, regexp_extract_all(
        string_agg(chr(10) || line, '' ORDER BY line_no),
        '\n(?:"(?:[^"]|"")*"?)?[^,\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\n]*)*') AS texts
    FROM split_lines GROUP BY source, file_name
), records AS (
    SELECT source, file_name, generate_subscripts(texts, 1) AS place, unnest(texts) AS text FROM files
), measured AS (
    SELECT source, file_name, text[2:] AS record, len(string_split(text, chr(10))) - 1 AS height,
           sum(len(string_split(text, chr(10))) - 1)
               OVER (PARTITION BY source, file_name ORDER BY place) AS last_rank
    FROM records
), ranks AS (
    SELECT source, file_name, line_no,
           row_number() OVER (PARTITION BY source, file_name ORDER BY line_no) AS rank
    FROM split_lines
)
SELECT m.source, m.file_name, a.line_no AS first_line, b.line_no AS last_line,
       len(regexp_extract_all(',' || record, ',("(?:[^"]|"")*"?[^,]*|[^,]*)'))::INT AS field_count,
       [CASE WHEN starts_with(field, '"')
             THEN replace(regexp_extract(field, '(?s)^"((?:[^"]|"")*)"?(.*)', 1), '""', '"')
                  || regexp_extract(field, '(?s)^"((?:[^"]|"")*)"?(.*)', 2)
             ELSE field END
        FOR field IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)] AS fields,
       regexp_full_match(regexp_extract_all(',' || record, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)[-1],
                         '"(?:[^"]|"")*') AS unclosed
FROM measured m
JOIN ranks a ON (a.source, a.file_name, a.rank) = (m.source, m.file_name, last_rank - height + 1)
JOIN ranks b ON (b.source, b.file_name, b.rank) = (m.source, m.file_name, last_rank)
WHERE record <> ''
