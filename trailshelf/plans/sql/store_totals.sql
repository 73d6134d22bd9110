-- Each store's kept rows, items and expected items per class.
WITH ${crawled}
SELECT store_id, row_count, no_items, class_idx, expected_items FROM distribution
