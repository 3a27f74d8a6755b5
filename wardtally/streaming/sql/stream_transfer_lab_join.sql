SELECT hadm_id, transfertime, curr_service, labevent_id, itemid, charttime
FROM services JOIN labevents USING (hadm_id)
WHERE charttime >= transfertime AND charttime < transfertime + INTERVAL 6 HOURS
