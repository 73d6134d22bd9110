-- The stems of each labelled trail, or none.
WITH inputs AS (SELECT bread_crumbs AS text FROM labelled_trails),
${features}
SELECT label_id, coalesce(string_agg(stem, ' ' ORDER BY place), '') AS stems
FROM labelled_trails LEFT JOIN texts ON text = bread_crumbs LEFT JOIN stems USING (text_no)
GROUP BY label_id
