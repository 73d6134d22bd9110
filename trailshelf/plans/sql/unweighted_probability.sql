-- Each kept row's plain confidence and density.
WITH ${crawled}
SELECT store_id, bread_crumbs AS bread_crumb, category_id, no_items, confidence, density FROM kept
