-- The unit vector of each product text.
WITH ${product_scores}
SELECT text_id, feature_idx, feature, occurrences, unit_value FROM products JOIN vectors USING (text_no)
