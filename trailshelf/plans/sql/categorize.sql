-- The best category of each product text.
WITH ${product_scores}
SELECT text_id, category_id, category, confidence AS probability, density FROM products
