-- Each class's lowest threshold with ten accepted rows and 90% precision.
WITH ${labelled_scores},
qualifying AS (
    SELECT category_id, threshold_percent::INTEGER AS threshold_percent, count(*) AS accepted,
           count(*) FILTER (label = category) AS correct
    FROM judged JOIN range(100) AS thresholds(threshold_percent) ON confidence > threshold_percent / 100
    WHERE density > 0 GROUP BY ALL HAVING accepted >= 10 AND 10 * correct >= 9 * accepted
)
SELECT category_id, threshold_percent, accepted, correct FROM current_classes LEFT JOIN qualifying USING (category_id)
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY threshold_percent) = 1
