-- The pairs of stem positions in each product text.
WITH inputs AS (SELECT product_text AS text FROM product_texts),
${features}
SELECT text_id, pair, occurrences FROM product_texts JOIN texts ON text = product_text JOIN pairs USING (text_no)
