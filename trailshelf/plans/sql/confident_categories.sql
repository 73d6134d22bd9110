-- The store categories above the threshold, with their size.
WITH ${crawled}
SELECT store_id, store_name, category_id, row_count, no_items, probability FROM category_groups WHERE probability > 0.5
