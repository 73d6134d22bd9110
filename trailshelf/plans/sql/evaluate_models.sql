-- Precision and recall of every valid model per category name.
WITH inputs AS (SELECT bread_crumbs AS text FROM labelled_trails),
chosen_models AS (SELECT model_name FROM model_files),
${scores},
judged AS (
    SELECT model_name, labelled_trails.category AS label, if(density > 0, best.category, NULL) AS prediction
    FROM labelled_trails JOIN best ON text = bread_crumbs WHERE label IS NOT NULL
),
category_names AS (SELECT model_name, category FROM classes UNION SELECT model_name, label FROM judged)
SELECT model_name, category, count(*) FILTER (label = category) AS labelled,
       count(*) FILTER (prediction = category) AS predicted,
       count(*) FILTER (label = category AND prediction = category) AS correct,
       correct / nullif(predicted, 0) AS precision_score, correct / nullif(labelled, 0) AS recall_score,
       2 * correct / nullif(predicted + labelled, 0) AS f1_score
FROM category_names LEFT JOIN judged USING (model_name) GROUP BY model_name, category
