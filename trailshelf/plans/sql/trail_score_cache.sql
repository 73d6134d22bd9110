-- Every distinct trail's score and the month that first delivered it.
WITH ${crawled}
SELECT bread_crumbs, date_trunc('month', make_timestamp(min(epoch_us(received_at))))::DATE AS first_month,
       category_id, confidence AS probability, density
FROM breadcrumbs JOIN best ON text = bread_crumbs WHERE bread_crumbs != '' GROUP BY ALL
