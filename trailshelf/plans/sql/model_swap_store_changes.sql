-- The store categories that are confident under the current or the candidate model.
WITH trail_rows AS (FROM breadcrumbs),
chosen_models AS (SELECT unnest(['current', 'candidate']) AS model_name),
${rollups}
SELECT store_id, store_name, category_id,
       CASE string_agg(model_name) FILTER (probability > 0.5)
            WHEN 'current' THEN 'lost' WHEN 'candidate' THEN 'gained' ELSE 'kept' END AS outcome,
       max(probability) FILTER (model_name = 'current') AS current_probability,
       max(probability) FILTER (model_name = 'candidate') AS candidate_probability
FROM category_groups GROUP BY store_id, store_name, category_id HAVING max(probability) > 0.5
