-- with: numeric_lab_results
SELECT labevent_id, subject_id, itemid, label, value,
       if(value < avg(value) OVER (), 'low', 'high') AS side
FROM numeric_lab_results WHERE label ILIKE '%potassium%'
QUALIFY min(value) OVER () < max(value) OVER ()
    AND abs(value - avg(value) OVER ()) > 3 * stddev_samp(value) OVER ()
