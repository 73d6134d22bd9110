-- Each class's area under the ROC curve, from the mean rank of its positives.
WITH ${labelled_scores},
ranked AS (
    SELECT scores.category_id, label = scores.category AS is_positive,
           rank() OVER (PARTITION BY scores.category_id ORDER BY round(p, 9))
           + (count(*) OVER (PARTITION BY scores.category_id, round(p, 9)) - 1) / 2 AS mid_rank
    FROM judged JOIN scores USING (text_no)
)
SELECT category_id, count(*) FILTER (is_positive) AS positives, count(*) FILTER (NOT is_positive) AS negatives,
       (sum(mid_rank) FILTER (is_positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM current_classes LEFT JOIN ranked USING (category_id) GROUP BY category_id
