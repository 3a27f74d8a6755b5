-- The figures of the profiling report; the top diagnoses also have their rank, code and version.
-- with: validate_patient_lines, validate_diagnosis_lines, released_titles
WITH p AS (SELECT * FROM validate_patient_lines WHERE error IS NULL),
d AS (SELECT * FROM validate_diagnosis_lines WHERE error IS NULL),
counts (section, item, figure) AS (
    SELECT 1, 'patients', count(*) FROM p
    UNION ALL SELECT 1, 'diagnoses', count(*) FROM d
    UNION ALL SELECT 1, 'code_pairs', count(DISTINCT (icd_code, icd_version)) FROM d
    UNION ALL SELECT 2, if(gender = 'F', 'Female', 'Male'), count(*) FROM p GROUP BY gender
    UNION ALL SELECT 3, 'min_age', min(age) FROM p
    UNION ALL SELECT 3, 'max_age', max(age) FROM p
    UNION ALL SELECT 6, 'alive', count(*) FROM p WHERE dod = ''
    UNION ALL SELECT 6, 'deceased', count(*) FROM p WHERE dod <> ''
), ratios (section, item, part, whole) AS (
    SELECT 3, 'avg_age', sum(age), count(*) FROM p
    UNION ALL SELECT 5, 'avg_diagnoses', count(*), count(DISTINCT subject_id) FROM d
    UNION ALL SELECT 6, 'mortality_pct', 100 * count(*) FILTER (dod <> ''), count(*) FROM p
), top AS (
    SELECT icd_code, icd_version, count(*) AS frequency,
           row_number() OVER (ORDER BY count(*) DESC, icd_code DESC, icd_version DESC) AS rank
    FROM d GROUP BY icd_code, icd_version QUALIFY rank <= 10
)
SELECT section, item, figure::DOUBLE AS figure FROM counts
UNION ALL BY NAME
SELECT section, item, coalesce(round_even(10 * part / nullif(whole, 0), 0) / 10, 0) AS figure
FROM ratios
UNION ALL BY NAME
SELECT 4 AS section, icd_code || '/' || icd_version AS item, frequency::DOUBLE AS figure,
       coalesce(title, 'Unknown') AS title, rank, icd_code, icd_version
FROM top LEFT JOIN released_titles USING (icd_code, icd_version)
