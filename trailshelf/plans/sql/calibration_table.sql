-- Accuracy and mean confidence in ten bands of confidence.
WITH ${labelled_scores}
SELECT least(floor(10 * confidence), 9)::INTEGER AS confidence_bin, count(*) AS row_count,
       count(*) FILTER (label = category) AS correct, correct / row_count AS accuracy, avg(confidence) AS mean_confidence
FROM judged WHERE density > 0 GROUP BY confidence_bin
