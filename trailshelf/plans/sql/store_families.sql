-- The connected groups of stores whose menus overlap by at least half.
WITH RECURSIVE menus AS (
    SELECT *, count(*) OVER (PARTITION BY store_id) AS trails
    FROM (SELECT DISTINCT store_id, bread_crumbs FROM breadcrumbs WHERE store_id IS NOT NULL AND bread_crumbs != '')
    QUALIFY trails >= 10
),
links AS MATERIALIZED (
    SELECT one.store_id, other.store_id AS relative
    FROM menus AS one JOIN menus AS other USING (bread_crumbs)
    GROUP BY one.store_id, other.store_id, one.trails, other.trails
    HAVING 2 * count(*) >= one.trails + other.trails - count(*)
),
relatives AS (
    FROM links
    UNION SELECT relatives.store_id, links.relative FROM relatives JOIN links ON links.store_id = relatives.relative
)
SELECT store_id, trails, min(relative) AS family_id, count(*) AS family_size
FROM relatives JOIN (SELECT DISTINCT store_id, trails FROM menus) USING (store_id) GROUP BY ALL
