-- Confident product texts outside the confident categories of their store.
WITH profiles AS (
    WITH ${crawled}
    SELECT store_id, list(DISTINCT category_id) AS profile FROM confident GROUP BY store_id
),
categorized AS (
    WITH ${product_scores}
    FROM products
)
SELECT text_id, store_id, category_id, confidence AS probability, len(profile) AS profile_size
FROM categorized JOIN profiles USING (store_id)
WHERE density > 0 AND confidence > 0.5 AND NOT list_contains(profile, category_id)
