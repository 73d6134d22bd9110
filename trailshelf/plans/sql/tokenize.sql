-- The tokens of each product text.
WITH inputs AS (SELECT product_text AS text FROM product_texts),
${features}
SELECT text_id, token_idx, token FROM product_texts JOIN texts ON text = product_text JOIN tokens USING (text_no)
