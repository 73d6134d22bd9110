-- The stems of each product text, in order.
WITH inputs AS (SELECT product_text AS text FROM product_texts),
${features}
SELECT text_id, coalesce(string_agg(stem, ' ' ORDER BY place), '') AS stems, count(stem) AS stem_count
FROM product_texts LEFT JOIN texts ON text = product_text LEFT JOIN stems USING (text_no)
GROUP BY text_id
