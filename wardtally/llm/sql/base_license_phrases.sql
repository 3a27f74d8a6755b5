-- The columns of license_findings that the base rules alone determine.
WITH phrases(label, phrase) AS (
    VALUES ('mit', 'mit license '), ('apache', 'apache license '), ('gpl', 'general public license ')
),
texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
triples AS (
    SELECT doc_id, place,
           concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward, '') AS ahead
    FROM places
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
found AS (SELECT doc_id, place, label FROM triples JOIN phrases ON starts_with(ahead, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
GROUP BY doc_id
