-- The store totals once every month is loaded.
WITH ${crawled}
SELECT store_id, category_id, no_items, expected_items, probability FROM distribution
