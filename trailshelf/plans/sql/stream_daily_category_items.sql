-- The on-time and the late rows of each crawl day and category.
WITH ${crawled},
dated AS (
    SELECT *, epoch_us(received_at) - epoch_us(crawled_at) > epoch_us(INTERVAL 72 HOUR) AS late
    FROM kept WHERE crawled_at IS NOT NULL
)
SELECT make_timestamp(epoch_us(crawled_at))::DATE AS crawl_day, category_id,
       count(*) FILTER (NOT late) AS row_count, sum(if(late, 0, no_items))::BIGINT AS no_items,
       sum(no_items * confidence) FILTER (NOT late) / sum(no_items) FILTER (NOT late) AS probability,
       count(*) FILTER (late) AS late_rows, sum(if(late, no_items, 0))::BIGINT AS late_items
FROM dated GROUP BY ALL
