-- The base counts, and limits three interquartile ranges beyond quartiles that are rounded to within 1%.
WITH split_texts AS (
    SELECT doc_id, lang, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM split_texts
), passages AS (
    SELECT doc_id, start, word || ' ' || lead(word, 1) OVER text_order || ' ' || lead(word, 2) OVER text_order
        || ' ' || lead(word, 3) OVER text_order || ' ' || lead(word, 4) OVER text_order AS passage
    FROM places WINDOW text_order AS (PARTITION BY doc_id ORDER BY start)
), repeated AS (
    SELECT doc_id, start FROM passages WHERE passage IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeat_words
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated) GROUP BY doc_id
), measures AS (
    SELECT doc_id, lang, source, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
        length(regexp_replace(body, '\PL+', '', 'g')) AS n_letters,
        length(regexp_replace(body, '\P{Lu}+', '', 'g')) AS n_capitals,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeat_words, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM split_texts LEFT JOIN repeats USING (doc_id)
), rules(rule_no, signal, min_spread, rejects_low, rejects_high) AS (
    VALUES (0, 'log_words', 1.0, true, false), (1, 'word_length', 0.8, true, true),
        (2, 'symbol_share', 0.015, false, true), (3, 'letter_share', 0.12, true, false),
        (4, 'capital_share', 0.1, false, true), (5, 'dup_line_share', 0.12, false, true)
), signals AS (
    SELECT doc_id, lang, source, unnest(range(6)) AS rule_no,
        unnest([ln(n_words), word_chars / n_words, n_symbols / word_chars, n_letters / word_chars,
            n_capitals / word_chars, n_dup_lines / n_lines]) AS value
    FROM measures WHERE NOT base_failed
), rounded AS (
    SELECT *, 1.01::DOUBLE / 0.99::DOUBLE AS growth,
        2 * pow(growth, ceil(ln(greatest(value, 1e-9)) / ln(growth))) / (growth + 1) AS estimate
    FROM signals
), compared AS (
    SELECT *, CASE WHEN count(*) OVER peers >= 50 THEN quantile_disc(estimate, [0.25, 0.75]) OVER peers
        ELSE quantile_disc(estimate, [0.25, 0.75]) OVER (PARTITION BY lang, rule_no) END AS quartiles
    FROM rounded JOIN rules USING (rule_no) WINDOW peers AS (PARTITION BY lang, source, rule_no)
), faults AS (
    SELECT doc_id, string_agg(signal, ',' ORDER BY rule_no) AS names
    FROM (SELECT *, 3 * greatest(quartiles[2] - quartiles[1], min_spread::DOUBLE) AS margin FROM compared)
    WHERE rejects_low AND value < quartiles[1] - margin OR rejects_high AND value > quartiles[2] + margin
    GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND names IS NULL AS kept, coalesce(names, '') AS outliers
FROM measures LEFT JOIN faults USING (doc_id)
