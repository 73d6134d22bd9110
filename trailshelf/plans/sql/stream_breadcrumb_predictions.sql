-- The prediction for each kept export line.
WITH ${exported}
SELECT store_id, bread_crumbs AS bread_crumb, category_id, category, no_items,
       no_items * confidence AS probability, no_items * density AS sparsity
FROM kept
