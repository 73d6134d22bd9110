-- What passes each confidence threshold.
WITH ${crawled}
SELECT threshold_percent::INTEGER AS threshold_percent, count(store_id) AS group_count,
       count(DISTINCT store_id) AS stores, coalesce(sum(no_items), 0)::BIGINT AS no_items
FROM range(0, 100, 5) AS thresholds(threshold_percent)
LEFT JOIN category_groups ON probability > threshold_percent / 100
GROUP BY ALL
