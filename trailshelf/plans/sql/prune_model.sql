-- Each class's weights and kept rows before and after dropping the weights below 0.5.
WITH ${crawled},
strong AS (FROM weights WHERE model_name = 'current' AND abs(weight) >= 0.5),
pruned_products AS (
    SELECT text_no, class_idx, sum(unit_value * weight) AS dot_product FROM vectors JOIN strong USING (feature_idx) GROUP BY ALL
),
pruned_best AS (
    SELECT text_no, first(class_idx ORDER BY 1 + exp(-intercept - coalesce(dot_product, 0)), class_idx) AS pruned_idx
    FROM texts CROSS JOIN classes LEFT JOIN pruned_products USING (text_no, class_idx)
    WHERE model_name = 'current' GROUP BY text_no
),
moves AS MATERIALIZED (SELECT class_idx, pruned_idx FROM kept JOIN pruned_best USING (text_no))
SELECT category_id,
       (SELECT count(*) FROM weights WHERE model_name = 'current' AND class_idx = class.class_idx) AS weights_before,
       (SELECT count(*) FROM strong WHERE class_idx = class.class_idx) AS weights_after,
       (SELECT count(*) FROM moves WHERE class_idx = class.class_idx) AS rows_before,
       (SELECT count(*) FROM moves WHERE pruned_idx = class.class_idx) AS rows_after,
       (SELECT count(*) FROM moves WHERE class_idx = class.class_idx AND pruned_idx = class.class_idx) AS rows_both
FROM current_classes AS class
