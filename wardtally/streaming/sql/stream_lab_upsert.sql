SELECT labevent_id, subject_id, itemid, charttime, storetime, valuenum, valueuom
FROM labevents
QUALIFY 1 = row_number() OVER (
    PARTITION BY labevent_id
    ORDER BY storetime DESC NULLS LAST, valuenum DESC NULLS LAST, charttime DESC NULLS LAST,
             subject_id DESC, itemid DESC, valueuom DESC NULLS LAST)
