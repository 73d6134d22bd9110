-- The three largest trails of each confident store category.
WITH ${crawled},
merged AS (
    SELECT store_id, store_name, category_id, bread_crumbs, confidence, sum(no_items)::BIGINT AS no_items
    FROM kept SEMI JOIN confident USING (store_id, store_name, category_id) GROUP BY ALL
)
SELECT store_id, store_name, category_id,
       (row_number() OVER (same_group ORDER BY no_items DESC, bread_crumbs))::INTEGER AS trail_rank,
       bread_crumbs, no_items, confidence, no_items / sum(no_items) OVER same_group AS item_share
FROM merged WINDOW same_group AS (PARTITION BY store_id, store_name, category_id)
QUALIFY trail_rank <= 3
