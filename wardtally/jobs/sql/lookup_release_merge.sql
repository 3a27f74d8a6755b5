-- with: stored_titles, released_titles
SELECT icd_code, icd_version, s.title AS old_title, r.title AS new_title,
       if(r.icd_code IS NULL, s.title, r.title) AS long_title,
       CASE WHEN s.icd_code IS NULL THEN 'added'
            WHEN r.icd_code IS NULL THEN 'retired'
            WHEN s.title = r.title THEN 'unchanged'
            ELSE 'retitled' END AS status
FROM stored_titles s FULL JOIN released_titles r USING (icd_code, icd_version)
