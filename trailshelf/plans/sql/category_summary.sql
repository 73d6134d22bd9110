-- The size, sellers and mean confidence of every class.
WITH ${crawled},
won AS (
    SELECT category_id, current_classes.category, count(store_id) AS row_count,
           coalesce(sum(no_items), 0)::BIGINT AS no_items, count(DISTINCT store_id) AS stores,
           sum(no_items * confidence) / sum(no_items) AS probability
    FROM current_classes LEFT JOIN kept USING (category_id) GROUP BY ALL
)
SELECT *,
       (SELECT count(DISTINCT store_id) FROM confident WHERE category_id = won.category_id) AS confident_stores,
       (SELECT coalesce(sum(expected_items), 0) FROM distribution WHERE category_id = won.category_id) AS expected_items
FROM won
