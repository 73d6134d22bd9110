-- The ten largest confident sellers of each category.
WITH ${crawled},
sellers AS (
    SELECT category_id, store_id, sum(no_items)::BIGINT AS no_items,
           sum(no_items * confidence) / sum(no_items) AS probability
    FROM kept GROUP BY ALL HAVING probability > 0.5
)
SELECT category_id, (row_number() OVER (PARTITION BY category_id ORDER BY no_items DESC, store_id))::INTEGER AS store_rank,
       store_id, no_items, probability, no_items / sum(no_items) OVER (PARTITION BY category_id) AS market_share
FROM sellers QUALIFY store_rank <= 10
