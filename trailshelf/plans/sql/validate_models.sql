-- Each model file's verdict, and the sizes of the valid ones.
WITH ${models}
SELECT model_name, verdict, class_count, feature_count,
       CASE WHEN verdict = 'valid' THEN count(weight) END AS weight_count
FROM verdicts LEFT JOIN valid_models USING (model_name) LEFT JOIN weights USING (model_name)
GROUP BY model_name, verdict, class_count, feature_count
