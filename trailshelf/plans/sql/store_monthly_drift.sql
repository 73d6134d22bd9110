-- Each store's mix in a crawl month against its previous crawl month.
WITH ${crawled},
monthly AS (
    SELECT store_id, date_trunc('month', make_timestamp(epoch_us(crawled_at)))::DATE AS crawl_month, scores.class_idx,
           scores.category_id, sum(no_items)::BIGINT AS no_items, sum(no_items * p) / sum(no_items) AS probability
    FROM kept JOIN scores USING (text_no) WHERE crawled_at IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, probability >= max(probability) OVER (PARTITION BY store_id, crawl_month) - 1e-9 AS is_top,
           lag(probability) OVER (PARTITION BY store_id, class_idx ORDER BY crawl_month) AS earlier
    FROM monthly
),
months AS (
    SELECT store_id, crawl_month, no_items, arg_min(category_id, class_idx) FILTER (is_top) AS category_id,
           sum(least(probability, earlier)) AS overlap
    FROM compared GROUP BY ALL
)
SELECT store_id, crawl_month, lag(crawl_month) OVER in_order AS previous_month, no_items,
       lag(no_items) OVER in_order AS previous_items, category_id,
       lag(category_id) OVER in_order AS previous_category_id, overlap
FROM months WINDOW in_order AS (PARTITION BY store_id ORDER BY crawl_month)
QUALIFY previous_month IS NOT NULL
