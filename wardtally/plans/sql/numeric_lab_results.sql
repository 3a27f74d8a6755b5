-- with: lab_values
SELECT labevent_id, subject_id, itemid, charttime, label, fluid, value, valueuom
FROM lab_values LEFT JOIN d_labitems USING (itemid) WHERE value IS NOT NULL
