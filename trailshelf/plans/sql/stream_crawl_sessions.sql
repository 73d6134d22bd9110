-- Each store's crawl sessions, split at pauses of more than 30 minutes.
WITH ${crawled},
pauses AS (
    SELECT *, epoch_us(crawled_at) - lag(epoch_us(crawled_at)) OVER (PARTITION BY store_id ORDER BY crawled_at) AS pause
    FROM (SELECT store_id, crawled_at, count(*) AS row_count FROM breadcrumbs GROUP BY ALL)
    WHERE store_id IS NOT NULL AND crawled_at IS NOT NULL
),
moments AS (
    SELECT *, count(*) FILTER (pause > epoch_us(INTERVAL 30 MINUTE))
                  OVER (PARTITION BY store_id ORDER BY crawled_at) AS session_no
    FROM pauses
),
by_class AS (
    SELECT store_id, session_no, class_idx, category_id, sum(no_items) AS no_items
    FROM moments JOIN kept USING (store_id, crawled_at) GROUP BY ALL
),
findings AS (
    SELECT store_id, session_no, sum(no_items) AS no_items,
           first(category_id ORDER BY no_items DESC, class_idx) AS category_id
    FROM by_class GROUP BY ALL
)
SELECT store_id, min(crawled_at) AS session_start, max(crawled_at) AS session_end, sum(row_count)::BIGINT AS row_count,
       coalesce(no_items, 0)::BIGINT AS kept_items, category_id
FROM moments LEFT JOIN findings USING (store_id, session_no) GROUP BY store_id, session_no, no_items, category_id
