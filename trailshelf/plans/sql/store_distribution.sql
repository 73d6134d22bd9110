-- Each store's expected items and share per category.
WITH ${crawled}
SELECT store_id, category_id, no_items, expected_items, probability FROM distribution
