-- The tokens that the dictionary or the vocabulary lacks.
WITH inputs AS (SELECT bread_crumbs AS text FROM breadcrumbs),
${features},
${models},
mentions AS (SELECT text_no, token, count(*) AS times FROM tokens GROUP BY ALL)
SELECT token, if(token IN (SELECT form FROM forms), 'not_in_vocabulary', 'not_in_dictionary') AS reason,
       sum(times)::BIGINT AS occurrences, count(*) AS row_count, count(DISTINCT store_id) AS stores
FROM breadcrumbs JOIN texts ON text = bread_crumbs JOIN mentions USING (text_no)
WHERE token NOT IN (SELECT form FROM forms JOIN vocabulary ON feature = lemma WHERE model_name = 'current')
GROUP BY token
