-- The totals and the leading category of every menu node.
WITH ${crawled},
split AS (
    SELECT *, list_filter([trim(part, ' ' || chr(9) || chr(10) || chr(13)) FOR part IN string_split(bread_crumbs, '>')],
                          lambda level: level != '') AS levels
    FROM kept
),
by_class AS (
    SELECT store_id, array_to_string(levels[1:depth], ' > ') AS node_path, depth::INTEGER AS depth, class_idx,
           category_id, count(*) AS row_count, sum(no_items) AS no_items
    FROM (SELECT *, generate_subscripts(levels, 1) AS depth FROM split) GROUP BY ALL
)
SELECT store_id, node_path, depth, sum(row_count)::BIGINT AS row_count, sum(no_items)::BIGINT AS no_items,
       first(category_id ORDER BY no_items DESC, class_idx) AS category_id,
       max(no_items) / sum(no_items) AS category_share
FROM by_class GROUP BY ALL
