-- The first confident sighting of each store and category.
WITH ${crawled}
SELECT store_id, category_id, crawled_at AS first_seen, bread_crumbs,
       epoch_us(crawled_at) - min(epoch_us(crawled_at)) OVER (PARTITION BY store_id)
           > epoch_us(INTERVAL 24 HOUR) AS added_later
FROM kept WHERE crawled_at IS NOT NULL AND confidence > 0.5
QUALIFY row_number() OVER (PARTITION BY store_id, category_id ORDER BY crawled_at, bread_crumbs) = 1
