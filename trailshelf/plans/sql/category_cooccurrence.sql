-- The sellers of every two categories, and their lift.
WITH ${crawled},
sold AS (
    SELECT *, count(*) OVER (PARTITION BY category_id) AS stores FROM (SELECT DISTINCT store_id, category_id FROM confident)
),
together AS (
    SELECT a.category_id AS category_a, b.category_id AS category_b, a.stores AS stores_a, b.stores AS stores_b,
           count(*) AS stores_both
    FROM sold AS a JOIN sold AS b ON a.store_id = b.store_id AND a.category_id < b.category_id GROUP BY ALL
)
SELECT *, stores_both * (SELECT count(DISTINCT store_id) FROM sold) / (stores_a * stores_b) AS lift FROM together
