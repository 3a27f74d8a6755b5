-- with: report_figures
WITH headings (section, heading) AS (
    VALUES (1, 'DATASET OVERVIEW'), (2, 'GENDER DISTRIBUTION'), (3, 'AGE DISTRIBUTION'),
           (4, 'TOP 10 DIAGNOSES'), (5, 'DIAGNOSES PER PATIENT'), (6, 'MORTALITY INSIGHT')
), captions (item, place, caption, width, number_format) AS (
    VALUES ('patients', 1, 'Total patients', 31, '%.0f'),
           ('diagnoses', 2, 'Total diagnosis records', 31, '%.0f'),
           ('code_pairs', 3, 'Unique ICD code/version pairs', 31, '%.0f'),
           ('Female', 1, 'Female', 8, '%.0f'),
           ('Male', 2, 'Male', 8, '%.0f'),
           ('min_age', 1, 'Minimum age', 12, '%.0f'),
           ('max_age', 2, 'Maximum age', 12, '%.0f'),
           ('avg_age', 3, 'Average age', 12, '%.1f'),
           ('avg_diagnoses', 1, 'Average diagnoses per patient', 29, '%.1f'),
           ('alive', 1, 'Alive', 9, '%.0f'),
           ('deceased', 2, 'Deceased', 9, '%.0f'),
           ('mortality_pct', 3, 'Mortality rate', 14, '%.1f%%')
), lines (section, place, line) AS (
    VALUES (0, 1, repeat('=', 60)),
           (0, 2, repeat(' ', 8) || 'DATA PROFILING REPORT'),
           (0, 3, repeat('=', 60)),
           (4, -1, '        Code  |  Version  |  Freq       |  Description'),
           (4, 0, repeat(' ', 4) || repeat('-', 72)),
           (7, 1, ''),
           (7, 2, repeat('=', 60))
    UNION ALL SELECT section, -3, '' FROM headings
    UNION ALL SELECT section, -2, section || '. ' || heading FROM headings
    UNION ALL
    SELECT section, place,
           '  ' || rpad(caption, width, ' ') || ': ' || coalesce(printf(number_format, figure), 'n/a')
    FROM report_figures JOIN captions USING (item)
    UNION ALL
    SELECT section, rank,
           printf('    %8s  |  ICD-%-2s  |  %4d times  |  %s',
                  icd_code, icd_version, figure::BIGINT, title)
    FROM report_figures WHERE section = 4
)
SELECT (row_number() OVER (ORDER BY section, place))::INT AS line_no, line FROM lines
