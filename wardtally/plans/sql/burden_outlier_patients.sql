-- with: patient_features, burden_box_by_mortality
SELECT subject_id, measure, is_deceased,
       if(measure = 'total_diagnoses', total_diagnoses, total_visits) AS value,
       if(value < whisker_low, 'low', 'high') AS side
FROM patient_features JOIN burden_box_by_mortality USING (is_deceased)
WHERE value NOT BETWEEN whisker_low AND whisker_high
