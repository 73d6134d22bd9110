-- Each distinct kept observation with its best category.
WITH ${crawled}
SELECT DISTINCT store_id, store_name, bread_crumbs, no_items, crawled_at, category_id, confidence
FROM kept WHERE crawled_at IS NOT NULL
