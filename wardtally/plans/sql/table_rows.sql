-- Every row of the stored tables as a list of texts.
SELECT row_number() OVER () AS row_id, * FROM (
    SELECT 'patients' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM patients
    UNION ALL SELECT 'diagnoses_icd', [UNPACK(COLUMNS(*)::VARCHAR)] FROM diagnoses_icd
    UNION ALL SELECT 'd_icd_diagnoses', [UNPACK(COLUMNS(*)::VARCHAR)] FROM d_icd_diagnoses
    UNION ALL SELECT 'labevents', [UNPACK(COLUMNS(*)::VARCHAR)] FROM labevents
    UNION ALL SELECT 'd_labitems', [UNPACK(COLUMNS(*)::VARCHAR)] FROM d_labitems
    UNION ALL SELECT 'drgcodes', [UNPACK(COLUMNS(*)::VARCHAR)] FROM drgcodes
    UNION ALL SELECT 'procedures_icd', [UNPACK(COLUMNS(*)::VARCHAR)] FROM procedures_icd
    UNION ALL SELECT 'services', [UNPACK(COLUMNS(*)::VARCHAR)] FROM services
)
