-- The three best categories of each product text that has a feature.
WITH ${product_scores}
SELECT text_id, standing AS category_rank, scores.category_id, scores.category, p AS probability
FROM products JOIN scores USING (text_no) WHERE standing <= 3 AND scores.density > 0
