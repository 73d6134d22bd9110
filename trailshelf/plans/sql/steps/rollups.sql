-- For trail_rows under chosen_models: the complete and the kept rows, and both views of a store.
inputs AS (SELECT bread_crumbs AS text FROM trail_rows),
${scores},
complete AS (
    FROM trail_rows JOIN best ON text = bread_crumbs
    WHERE store_id IS NOT NULL AND store_name IS NOT NULL AND no_items IS NOT NULL AND bread_crumbs != ''
),
kept AS MATERIALIZED (FROM complete WHERE no_items > 0 AND density > 0),
distribution AS (
    SELECT store_id, scores.class_idx, scores.category_id, count(*) AS row_count, sum(no_items)::BIGINT AS no_items,
           sum(no_items * p) AS expected_items, sum(no_items * p) / sum(no_items) AS probability
    FROM kept JOIN scores USING (model_name, text_no) GROUP BY ALL
),
category_groups AS (
    SELECT model_name, store_id, store_name, category_id, category, count(*) AS row_count,
           sum(no_items)::BIGINT AS no_items, sum(no_items * confidence) / sum(no_items) AS probability,
           sum(no_items * density) / sum(no_items) AS sparsity
    FROM kept GROUP BY ALL
),
confident AS (
    SELECT store_id, store_name, category_id, category, probability, sparsity FROM category_groups WHERE probability > 0.5
)
