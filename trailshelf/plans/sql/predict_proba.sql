-- The probability of each product text and class.
WITH ${product_scores}
SELECT text_id, scores.class_idx, scores.category_id, p AS probability, scores.density
FROM products JOIN scores USING (text_no)
