-- verdicts: every model file judged; classes, vocabulary and weights: the valid models as tables.
model_objects AS MATERIALIZED (
    SELECT model_name, CASE WHEN json_valid(model_json) THEN model_json::JSON END AS doc FROM model_files
),
class_entries AS MATERIALIZED (
    SELECT model_name,
           try_cast(regexp_extract(unnest(json_keys(doc, '$.classes')), '^(0|[1-9]\d*)$') AS INTEGER) AS class_idx,
           unnest(doc -> '$.classes.*') AS entry
    FROM model_objects
),
name_entries AS MATERIALIZED (
    SELECT model_name, unnest(json_keys(doc, '$.class_names')) AS id, unnest(doc -> '$.class_names.*') AS entry
    FROM model_objects
),
intercept_entries AS MATERIALIZED (
    SELECT model_name, generate_subscripts(doc -> '$.intercept[*]', 1) - 1 AS class_idx,
           unnest(doc -> '$.intercept[*]') AS entry
    FROM model_objects
),
feature_entries AS MATERIALIZED (
    SELECT model_name, unnest(json_keys(doc, '$.vocabulary')) AS feature, unnest(doc -> '$.vocabulary.*') AS entry
    FROM model_objects
),
block_entries AS MATERIALIZED (
    SELECT model_name, generate_subscripts(doc -> '$.coefficients.*', 1) - 1 AS class_idx,
           unnest(doc -> '$.coefficients.*') AS entry
    FROM model_objects
),
weight_entries AS MATERIALIZED (
    SELECT model_name, class_idx,
           try_cast(regexp_extract(unnest(json_keys(entry, '$.class_coefficients')), '^(0|[1-9]\d*)$') AS INTEGER)
               AS feature_idx,
           unnest(entry -> '$.class_coefficients.*') AS entry
    FROM block_entries
),
model_sizes AS MATERIALIZED (
    SELECT model_name, json_type(doc) AS kind,
           json_type(doc, ['$.classes', '$.class_names', '$.intercept', '$.vocabulary', '$.coefficients']) AS sections,
           len(json_keys(doc, '$.classes')) AS class_count, len(json_keys(doc, '$.vocabulary')) AS feature_count,
           json_array_length(doc, '$.intercept') AS intercepts, len(json_keys(doc, '$.coefficients')) AS blocks
    FROM model_objects
),
badly_shaped AS (
    SELECT model_name FROM model_sizes WHERE sections IS DISTINCT FROM ['OBJECT', 'OBJECT', 'ARRAY', 'OBJECT', 'OBJECT']
    UNION SELECT model_name FROM class_entries WHERE json_type(entry) NOT LIKE '%BIGINT'
    UNION SELECT model_name FROM feature_entries WHERE json_type(entry) NOT LIKE '%BIGINT'
    UNION SELECT model_name FROM name_entries WHERE json_type(entry) != 'VARCHAR'
    UNION SELECT model_name FROM intercept_entries
          WHERE json_type(entry) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR isinf(try_cast(entry::VARCHAR AS DOUBLE))
    UNION SELECT model_name FROM weight_entries
          WHERE json_type(entry) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR isinf(try_cast(entry::VARCHAR AS DOUBLE))
    UNION SELECT model_name FROM block_entries
          WHERE coalesce(json_type(entry, '$.size'), '') NOT LIKE '%BIGINT'
             OR json_type(entry, '$.class_coefficients') IS DISTINCT FROM 'OBJECT'
),
mismatched AS (
    SELECT model_name FROM model_sizes WHERE class_count = 0 OR intercepts != class_count OR blocks != class_count
    UNION SELECT model_name FROM class_entries GROUP BY model_name
          HAVING list_sort(list(class_idx)) IS DISTINCT FROM range(count(*)) OR count(DISTINCT entry) != count(*)
    UNION SELECT model_name FROM class_entries AS class
          ANTI JOIN name_entries AS named ON named.model_name = class.model_name AND named.id = class.entry::VARCHAR
),
badly_indexed AS (
    SELECT model_name FROM model_sizes WHERE feature_count = 0
    UNION SELECT model_name FROM feature_entries GROUP BY model_name
          HAVING list_sort(list(try_cast(entry AS BIGINT))) IS DISTINCT FROM range(count(*))
    UNION SELECT model_name FROM weight_entries JOIN model_sizes USING (model_name)
          WHERE feature_idx IS NULL OR feature_idx NOT BETWEEN 0 AND feature_count - 1
),
verdicts AS MATERIALIZED (
    SELECT model_name,
           CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN model_name IN (FROM badly_shaped) THEN 'bad_shape'
                WHEN model_name IN (FROM mismatched) THEN 'class_mismatch'
                WHEN model_name IN (FROM badly_indexed) THEN 'bad_index'
                ELSE 'valid' END AS verdict
    FROM model_sizes
),
valid_models AS MATERIALIZED (
    SELECT model_name, class_count, feature_count FROM model_sizes JOIN verdicts USING (model_name) WHERE verdict = 'valid'
),
classes AS MATERIALIZED (
    SELECT class.model_name, class.class_idx, try_cast(class.entry AS BIGINT) AS category_id,
           named.entry ->> '$' AS category, try_cast(bias.entry AS DOUBLE) AS intercept,
           try_cast(block.entry -> '$.size' AS BIGINT) AS declared_size
    FROM class_entries AS class
    JOIN valid_models USING (model_name)
    JOIN intercept_entries AS bias USING (model_name, class_idx)
    JOIN block_entries AS block USING (model_name, class_idx)
    JOIN name_entries AS named ON named.model_name = class.model_name AND named.id = class.entry::VARCHAR
),
current_classes AS (
    SELECT class_idx, category_id, category FROM classes WHERE model_name = 'current'
),
vocabulary AS MATERIALIZED (
    SELECT model_name, feature, try_cast(entry AS INTEGER) AS feature_idx
    FROM feature_entries JOIN valid_models USING (model_name)
),
weights AS MATERIALIZED (
    SELECT model_name, class_idx::INTEGER AS class_idx, feature_idx, try_cast(entry AS DOUBLE) AS weight
    FROM weight_entries JOIN valid_models USING (model_name)
)
