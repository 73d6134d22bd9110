-- The rows whose trail has a character.
SELECT store_id, store_name, bread_crumbs, no_items FROM breadcrumbs WHERE length(bread_crumbs) > 0
