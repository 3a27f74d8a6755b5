-- with: most_measured_results, lab_letter_values
WITH deepest AS (
    SELECT * FROM lab_letter_values QUALIFY level = max(level) OVER (PARTITION BY label)
)
SELECT labevent_id, subject_id, itemid, charttime, label, value,
       if(value < lower_value, 'low', 'high') AS side,
       if(value < lower_value, lower_value, upper_value) AS bound
FROM most_measured_results JOIN deepest USING (label)
WHERE value < lower_value OR value > upper_value
