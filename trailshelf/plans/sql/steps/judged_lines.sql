-- judged_lines: every export line with the reason it is invalid; exported_trails: the valid ones.
line_objects AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS line FROM breadcrumb_lines
),
judged_lines AS (
    SELECT *,
           CASE WHEN trim(raw_line, ' ' || chr(9)) = '' THEN 'blank'
                WHEN json_type(line) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN (line ->> '$.storeId') IS NULL OR (line ->> '$.storeName') IS NULL
                  OR (line ->> '$.breadCrumbs') IS NULL OR (line ->> '$.noItems') IS NULL THEN 'missing_field'
                WHEN json_type(line, '$.storeId') NOT LIKE '%BIGINT' OR try_cast(line ->> '$.storeId' AS BIGINT) IS NULL
                  OR json_type(line, '$.noItems') NOT LIKE '%BIGINT' OR try_cast(line ->> '$.noItems' AS BIGINT) IS NULL
                  OR json_type(line, '$.storeName') != 'VARCHAR'
                  OR json_type(line, '$.breadCrumbs') != 'VARCHAR' THEN 'wrong_type' END AS reason
    FROM line_objects
),
exported_trails AS MATERIALIZED (
    SELECT file_name,
           try_cast(line ->> '$.storeId' AS BIGINT) AS store_id,
           line ->> '$.storeName' AS store_name,
           line ->> '$.breadCrumbs' AS bread_crumbs,
           try_cast(line ->> '$.noItems' AS BIGINT) AS no_items
    FROM judged_lines WHERE reason IS NULL
)
