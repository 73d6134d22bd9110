-- The margin and the sigmoid of each product text and class.
WITH ${product_scores}
SELECT text_id, scores.class_idx, scores.category_id, margin, sigmoid AS raw_probability
FROM products JOIN scores USING (text_no)
