-- The complete trail rows, which a round trip through files must not change.
SELECT store_id, store_name, bread_crumbs, no_items FROM breadcrumbs
WHERE store_id IS NOT NULL AND store_name IS NOT NULL AND bread_crumbs IS NOT NULL AND no_items IS NOT NULL
