-- The kept trails whose path and leaf confidently disagree.
WITH cut AS MATERIALIZED (
    WITH ${crawled}
    SELECT bread_crumbs, regexp_extract(bread_crumbs, '(?s)^(.*)>', 1) AS path,
           string_split(bread_crumbs, '>')[-1] AS leaf, sum(no_items)::BIGINT AS no_items,
           count(DISTINCT store_id) AS stores
    FROM kept WHERE contains(bread_crumbs, '>') GROUP BY ALL
),
parts AS MATERIALIZED (
    WITH inputs AS (SELECT unnest([path, leaf]) AS text FROM cut),
    chosen_models AS (SELECT 'current' AS model_name),
    ${scores}
    FROM best WHERE density > 0 AND confidence > 0.5
)
SELECT bread_crumbs, above.category_id AS path_category_id, above.confidence AS path_probability,
       below.category_id AS leaf_category_id, below.confidence AS leaf_probability, no_items, stores
FROM cut JOIN parts AS above ON above.text = path JOIN parts AS below ON below.text = leaf
WHERE above.category_id != below.category_id
