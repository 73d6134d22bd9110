-- The features that at least three labelled rows have, numbered in order.
WITH inputs AS (SELECT bread_crumbs AS text FROM labelled_trails WHERE bread_crumbs IS NOT NULL AND category IS NOT NULL),
${features}
SELECT feature, (row_number() OVER (ORDER BY feature) - 1)::INTEGER AS feature_idx, count(*) AS row_count
FROM inputs JOIN texts USING (text) JOIN features USING (text_no) GROUP BY feature HAVING count(*) >= 3
