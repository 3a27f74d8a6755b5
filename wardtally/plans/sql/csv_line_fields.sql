-- with: split_lines
SELECT source, file_name, line_no, len(fields)::INT AS field_count, fields FROM split_lines
