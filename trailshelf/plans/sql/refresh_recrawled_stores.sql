-- The confident categories of each store's latest crawl.
WITH trail_rows AS (
    FROM breadcrumbs
    QUALIFY max(epoch_us(crawled_at)) OVER (PARTITION BY store_id) - epoch_us(crawled_at) <= epoch_us(INTERVAL 24 HOUR)
),
chosen_models AS (SELECT 'current' AS model_name),
${rollups}
FROM confident
