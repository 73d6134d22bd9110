-- The three features that add most to each kept trail's best class.
WITH ${crawled},
trail_features AS MATERIALIZED (
    SELECT DISTINCT text_no, class_idx, category_id, model_name, feature_idx, feature, unit_value
    FROM kept JOIN vectors USING (model_name, text_no)
),
ranked AS (
    SELECT *, unit_value * weight AS contribution,
           (row_number() OVER (PARTITION BY text_no ORDER BY unit_value * weight DESC, feature_idx))::INTEGER AS feature_rank
    FROM trail_features JOIN weights USING (model_name, class_idx, feature_idx)
)
SELECT text AS bread_crumbs, feature_rank, category_id, feature, contribution
FROM ranked JOIN texts USING (text_no) WHERE contribution > 0 AND feature_rank <= 3
