-- The rollups of all crawled rows under the default model.
trail_rows AS (FROM breadcrumbs),
chosen_models AS (SELECT 'current' AS model_name),
${rollups}
