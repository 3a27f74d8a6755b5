-- One title per diagnosis in the delivered code dictionary.
-- with: validate_lookup_lines
SELECT icd_code, icd_version, min(long_title) AS title
FROM validate_lookup_lines WHERE error IS NULL
GROUP BY icd_code, icd_version
