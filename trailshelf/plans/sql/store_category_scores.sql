-- Every store and winning category, before any threshold.
WITH ${crawled}
SELECT * EXCLUDE (model_name) FROM category_groups
