-- The category of each featureless trail after five exchanges between stores and trails.
WITH RECURSIVE holdings AS MATERIALIZED (
    WITH ${crawled}
    SELECT store_id, bread_crumbs, sum(no_items)::DOUBLE AS items FROM complete WHERE no_items > 0 AND density = 0 GROUP BY ALL
    UNION ALL BY NAME SELECT store_id, class_idx, category_id, expected_items AS items FROM distribution
),
links AS (SELECT store_id, bread_crumbs, items AS weight FROM holdings WHERE bread_crumbs IS NOT NULL),
known AS (SELECT store_id, class_idx, category_id, items FROM holdings WHERE bread_crumbs IS NULL),
inferred AS (
    SELECT 1 AS step, bread_crumbs, class_idx, category_id, sum(weight * share) / sum(weight) AS probability
    FROM links JOIN (SELECT *, items / sum(items) OVER (PARTITION BY store_id) AS share FROM known) USING (store_id)
    GROUP BY bread_crumbs, class_idx, category_id
    UNION ALL
    SELECT step + 1, bread_crumbs, class_idx, category_id, sum(weight * share) / sum(weight)
    FROM links JOIN (
        SELECT *, total / sum(total) OVER (PARTITION BY store_id) AS share
        FROM (
            SELECT step, store_id, class_idx, category_id, sum(weight * probability) + coalesce(max(items), 0) AS total
            FROM inferred JOIN links USING (bread_crumbs) LEFT JOIN known USING (store_id, class_idx, category_id)
            WHERE step < 5 GROUP BY ALL
        )
    ) USING (store_id)
    GROUP BY step, bread_crumbs, class_idx, category_id
),
leaders AS (
    SELECT bread_crumbs, min(step) AS first_round,
           arg_min(category_id, class_idx) FILTER (step = 5 AND is_top) AS category_id,
           arg_min(probability, class_idx) FILTER (step = 5 AND is_top) AS probability
    FROM (SELECT *, probability >= max(probability) OVER (PARTITION BY step, bread_crumbs) - 1e-9 AS is_top FROM inferred)
    GROUP BY bread_crumbs
)
SELECT DISTINCT bread_crumbs, category_id, probability, first_round FROM links LEFT JOIN leaders USING (bread_crumbs)
