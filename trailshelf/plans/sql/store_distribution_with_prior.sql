-- Each store's shares and mean density, featureless trails included.
WITH ${crawled}
SELECT store_id, scores.category_id, sum(no_items)::BIGINT AS no_items, sum(no_items * p) / sum(no_items) AS probability,
       sum(no_items * greatest(scores.density, 1 / feature_count)) / sum(no_items) AS sparsity
FROM complete JOIN scores USING (model_name, text_no) JOIN valid_models USING (model_name)
WHERE no_items > 0 GROUP BY ALL
