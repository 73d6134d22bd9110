-- The store totals once every row has arrived.
WITH ${crawled}
SELECT store_id, category_id, no_items, expected_items, probability FROM distribution
