-- The latest observation of each store's trails, unless it has no items.
WITH ${crawled},
latest AS (
    FROM complete WHERE crawled_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, bread_crumbs ORDER BY crawled_at DESC, received_at DESC, no_items DESC, store_name DESC
    ) = 1
)
SELECT store_id, bread_crumbs, store_name, no_items, crawled_at, if(density > 0, category_id, NULL) AS category_id,
       if(density > 0, confidence, NULL) AS confidence
FROM latest WHERE no_items > 0
