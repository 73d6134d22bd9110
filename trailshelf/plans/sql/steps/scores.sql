-- For inputs(text) under chosen_models(model_name): vectors, scores per class, and the best class.
${models},
${features},
vectors AS MATERIALIZED (
    SELECT *, occurrences / sqrt(sum(occurrences * occurrences) OVER (PARTITION BY model_name, text_no)) AS unit_value
    FROM features JOIN vocabulary USING (feature) JOIN chosen_models USING (model_name)
),
feature_counts AS (SELECT model_name, text_no, count(*) AS found FROM vectors GROUP BY ALL),
dot_products AS (
    SELECT model_name, text_no, class_idx, sum(unit_value * weight) AS dot_product
    FROM vectors JOIN weights USING (model_name, feature_idx) GROUP BY ALL
),
margins AS (
    SELECT model_name, text_no, class_idx, category_id, category, coalesce(found, 0) / feature_count AS density,
           intercept + coalesce(dot_product, 0) AS margin, 1 / (1 + exp(-margin)) AS sigmoid
    FROM texts CROSS JOIN classes JOIN chosen_models USING (model_name) JOIN valid_models USING (model_name)
    LEFT JOIN feature_counts USING (model_name, text_no)
    LEFT JOIN dot_products USING (model_name, text_no, class_idx)
),
scores AS MATERIALIZED (
    SELECT *, (row_number() OVER (PARTITION BY model_name, text_no ORDER BY p DESC, class_idx))::INTEGER AS standing
    FROM (SELECT *, sigmoid / sum(sigmoid) OVER (PARTITION BY model_name, text_no) AS p FROM margins)
),
best AS MATERIALIZED (
    SELECT model_name, text_no, text, class_idx, category_id, category, p AS confidence, density
    FROM scores JOIN texts USING (text_no) WHERE standing = 1
)
