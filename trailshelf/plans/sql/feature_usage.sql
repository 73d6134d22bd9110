-- How often each feature fires in the kept rows.
WITH ${crawled},
fired AS (SELECT feature_idx, occurrences, no_items, store_id FROM kept JOIN vectors USING (text_no))
SELECT feature_idx, feature, count(store_id) AS row_count, coalesce(sum(occurrences), 0)::BIGINT AS occurrences,
       coalesce(sum(no_items), 0)::BIGINT AS no_items, count(DISTINCT store_id) AS stores
FROM vocabulary LEFT JOIN fired USING (feature_idx) WHERE model_name = 'current' GROUP BY ALL
