-- The rows of each label by predicted category.
WITH ${labelled_scores},
cells AS (SELECT label, if(density > 0, category_id, -1) AS predicted_id, count(*) AS row_count FROM judged GROUP BY ALL)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY label) AS label_share FROM cells
