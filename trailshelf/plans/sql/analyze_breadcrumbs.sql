-- The three outputs of the main job as one table.
WITH ${exported}
SELECT 'predictions' AS output_name, store_id, NULL::VARCHAR AS store_name, bread_crumbs AS bread_crumb, category_id,
       category, no_items, no_items * confidence AS probability, no_items * density AS sparsity
FROM kept
UNION ALL BY NAME SELECT 'probabilities' AS output_name, store_id, category_id, no_items, probability FROM distribution
UNION ALL BY NAME SELECT 'categories' AS output_name, * FROM confident
