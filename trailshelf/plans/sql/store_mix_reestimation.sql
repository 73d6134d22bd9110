-- Each store's mix after one and after ten steps of expectation-maximisation.
WITH RECURSIVE listings AS MATERIALIZED (
    WITH ${crawled}
    SELECT store_id, text_no, scores.category_id, p, sum(no_items) AS no_items
    FROM kept JOIN scores USING (text_no) GROUP BY ALL
),
overall AS MATERIALIZED (SELECT category_id, sum(no_items * p) / sum(no_items) AS share FROM listings GROUP BY ALL),
mixes AS (
    SELECT DISTINCT 0 AS step, store_id, category_id, share AS mix FROM listings JOIN overall USING (category_id)
    UNION ALL
    SELECT step + 1, store_id, category_id, sum(no_items * posterior) / sum(no_items)
    FROM (
        SELECT *, if(share = 0, 0, p * mix / share) AS raw, raw / sum(raw) OVER (PARTITION BY store_id, text_no) AS posterior
        FROM mixes JOIN listings USING (store_id, category_id) JOIN overall USING (category_id) WHERE step < 10
    )
    GROUP BY step, store_id, category_id
)
SELECT store_id, category_id, max(mix) FILTER (step = 1) AS probability,
       max(mix) FILTER (step = 10) AS adjusted_probability
FROM mixes GROUP BY ALL
