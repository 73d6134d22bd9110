-- Each store's rows by the first reason to drop them.
WITH ${crawled},
kinds AS (
    SELECT store_id, no_items,
           CASE WHEN store_name IS NULL OR bread_crumbs IS NULL OR no_items IS NULL THEN 'incomplete'
                WHEN bread_crumbs = '' THEN 'empty'
                WHEN no_items <= 0 THEN 'no_item'
                WHEN density = 0 THEN 'unknown'
                ELSE 'kept' END AS kind
    FROM breadcrumbs LEFT JOIN best ON text = bread_crumbs WHERE store_id IS NOT NULL
)
SELECT store_id,
       count(*) FILTER (kind = 'incomplete') AS incomplete_rows,
       count(*) FILTER (kind = 'empty') AS empty_rows,
       count(*) FILTER (kind = 'no_item') AS no_item_rows,
       count(*) FILTER (kind = 'unknown') AS unknown_rows,
       count(*) FILTER (kind = 'kept') AS kept_rows,
       sum(if(kind = 'unknown', no_items, 0))::BIGINT AS unknown_items,
       sum(if(kind = 'kept', no_items, 0))::BIGINT AS kept_items,
       kept_items / nullif(kept_items + unknown_items, 0) AS coverage
FROM kinds GROUP BY store_id
