-- The kept trails without a confident class, those with most items first.
WITH ${crawled},
unsure AS (
    SELECT text_no, bread_crumbs, category_id, confidence, sum(no_items)::BIGINT AS no_items,
           count(DISTINCT store_id) AS stores
    FROM kept WHERE confidence <= 0.5 GROUP BY ALL
)
SELECT bread_crumbs, row_number() OVER (ORDER BY no_items DESC, bread_crumbs) AS review_rank, unsure.category_id,
       confidence, scores.category_id AS runner_up_id, p AS runner_up_probability, no_items, stores
FROM unsure JOIN scores USING (text_no) WHERE standing = 2
