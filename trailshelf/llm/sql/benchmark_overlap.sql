-- Every window of every item against every place in every document.
WITH doc_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 13) AS width
    FROM benchmark
), item_windows AS (
    SELECT item_id, width, array_to_string(words[start:start + width - 1], ' ') AS wording
    FROM item_words, unnest(range(1, len(words) - width + 2)) AS starts(start)
    WHERE width > 0
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM doc_words
), onwards AS (
    SELECT doc_id, start,
        list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM places
), doc_windows AS (
    SELECT doc_id, start, width, array_to_string(words[1:width], ' ') AS wording
    FROM onwards JOIN (SELECT DISTINCT width FROM item_windows) AS widths ON width <= len(words)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM doc_windows JOIN item_windows USING (width, wording)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS hit_words, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM doc_words LEFT JOIN totals USING (doc_id)
