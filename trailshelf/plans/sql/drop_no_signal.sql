-- Each kept row's best category, weighted by its items.
WITH ${crawled}
SELECT store_id, store_name, bread_crumbs, no_items, category_id,
       no_items * confidence AS weighted_confidence, no_items * density AS weighted_density
FROM kept
