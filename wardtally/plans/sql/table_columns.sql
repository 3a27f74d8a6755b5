-- Every column of the stored tables with its position and type.
WITH declared (table_name, columns) AS (
    VALUES ('patients', ['subject_id bigint', 'gender string', 'anchor_age int', 'anchor_year int',
                         'anchor_year_group string', 'dod date']),
           ('diagnoses_icd', ['subject_id bigint', 'hadm_id bigint', 'seq_num int',
                              'icd_code string', 'icd_version string']),
           ('d_icd_diagnoses', ['icd_code string', 'icd_version string', 'long_title string']),
           ('labevents', ['labevent_id bigint', 'subject_id bigint', 'hadm_id bigint',
                          'specimen_id bigint', 'itemid bigint', 'order_provider_id string',
                          'charttime timestamp_ntz', 'storetime timestamp_ntz', 'valuenum string',
                          'valueuom string', 'comments string']),
           ('d_labitems', ['itemid bigint', 'label string', 'fluid string', 'category string']),
           ('drgcodes', ['subject_id bigint', 'hadm_id bigint', 'drg_type string',
                         'drg_code string', 'description string', 'drg_severity int',
                         'drg_mortality int']),
           ('procedures_icd', ['subject_id bigint', 'hadm_id bigint', 'seq_num int',
                               'chartdate date', 'icd_code string', 'icd_version string']),
           ('services', ['subject_id bigint', 'hadm_id bigint', 'transfertime timestamp_ntz',
                         'prev_service string', 'curr_service string'])
)
SELECT table_name, generate_subscripts(columns, 1) AS position,
       split_part(unnest(columns), ' ', 1) AS column_name,
       split_part(unnest(columns), ' ', 2) AS data_type
FROM declared
