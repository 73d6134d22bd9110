-- Each store's categories by share of items, under its latest name.
WITH ${crawled},
store_names AS (
    SELECT store_id, first(store_name ORDER BY received_at DESC, store_name) AS store_name,
           count(DISTINCT store_name) AS name_count
    FROM kept GROUP BY store_id
),
merged AS (
    SELECT store_id, category_id, sum(no_items)::BIGINT AS no_items,
           sum(no_items * confidence) / sum(no_items) AS probability
    FROM kept GROUP BY ALL
)
SELECT store_id, category_id, store_name, name_count, no_items,
       no_items / sum(no_items) OVER (PARTITION BY store_id) AS item_share, probability, probability > 0.5 AS confident,
       (row_number() OVER (PARTITION BY store_id ORDER BY no_items DESC, category_id))::INTEGER AS share_rank
FROM merged JOIN store_names USING (store_id)
