-- The rollups of the valid export lines under the default model.
${judged_lines},
trail_rows AS (FROM exported_trails),
chosen_models AS (SELECT 'current' AS model_name),
${rollups}
