-- The runs of consecutive crawls in which a store confidently sells a category.
WITH pauses AS (
    SELECT *, epoch_us(crawled_at) - lag(epoch_us(crawled_at)) OVER (PARTITION BY store_id ORDER BY crawled_at) AS pause
    FROM breadcrumbs WHERE store_id IS NOT NULL AND crawled_at IS NOT NULL
),
trail_rows AS MATERIALIZED (
    SELECT *, count(*) FILTER (pause > epoch_us(INTERVAL 24 HOUR)) OVER (PARTITION BY store_id ORDER BY crawled_at) AS crawl
    FROM pauses
),
chosen_models AS (SELECT 'current' AS model_name),
${rollups},
starts AS (SELECT store_id, crawl, min(crawled_at) AS start FROM trail_rows GROUP BY ALL),
sold AS (
    SELECT DISTINCT store_id, category_id, crawl FROM kept GROUP BY store_id, store_name, category_id, crawl
    HAVING sum(no_items * confidence) / sum(no_items) > 0.5
),
runs AS (
    SELECT store_id, category_id, min(crawl) AS crawl, count(*) AS crawls
    FROM (SELECT *, crawl - row_number() OVER (PARTITION BY store_id, category_id ORDER BY crawl) AS run FROM sold)
    GROUP BY store_id, category_id, run
)
SELECT runs.store_id, category_id, opening.start AS valid_from, closing.start AS valid_to, crawls
FROM runs JOIN starts AS opening USING (store_id, crawl)
LEFT JOIN starts AS closing ON closing.store_id = runs.store_id AND closing.crawl = runs.crawl + crawls
