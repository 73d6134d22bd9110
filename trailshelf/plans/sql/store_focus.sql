-- Each store's main category and the spread of its shares.
WITH ${crawled},
ordered AS (
    SELECT *, probability >= max(probability) OVER (PARTITION BY store_id) - 1e-9 AS is_top,
           sum(probability) OVER (PARTITION BY store_id ORDER BY probability DESC, class_idx) AS covered
    FROM distribution
)
SELECT store_id, arg_min(category_id, class_idx) FILTER (is_top) AS category_id, no_items,
       arg_min(probability, class_idx) FILTER (is_top) AS main_share,
       1 / sum(probability * probability) AS effective_categories,
       (1 + count(*) FILTER (covered < 0.8))::INTEGER AS core_categories
FROM ordered GROUP BY store_id, no_items
