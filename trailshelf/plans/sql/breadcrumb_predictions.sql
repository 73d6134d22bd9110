-- Each kept row's best category with its weighted probability and density.
WITH ${crawled}
SELECT store_id, bread_crumbs AS bread_crumb, category_id, category, no_items,
       no_items * confidence AS probability, no_items * density AS sparsity
FROM kept
