-- For the distinct values of inputs(text), numbered in texts: their tokens, stems, pairs and features.
${forms},
texts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY text) AS text_no, text FROM (SELECT DISTINCT coalesce(text, '') AS text FROM inputs)
),
token_lists AS (
    SELECT text_no, list_filter(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[\p{L}\p{Nd}\p{Mn}_]+'),
                                lambda word: regexp_full_match(word, '[a-z0-9]{2,}')) AS listed
    FROM texts
),
tokens AS (
    SELECT text_no, (generate_subscripts(listed, 1) - 1)::INTEGER AS token_idx, unnest(listed) AS token FROM token_lists
),
stems AS MATERIALIZED (
    SELECT text_no, row_number() OVER (PARTITION BY text_no ORDER BY token_idx, lemma) AS place, lemma AS stem
    FROM tokens JOIN forms ON form = token
),
pairs AS (
    SELECT one.text_no, least(one.stem, other.stem) || '_' || greatest(one.stem, other.stem) AS pair,
           count(*) AS occurrences
    FROM stems AS one JOIN stems AS other ON one.text_no = other.text_no AND one.place < other.place
    GROUP BY ALL
),
features AS (
    SELECT text_no, pair AS feature, sum(occurrences)::BIGINT AS occurrences
    FROM (FROM pairs UNION ALL SELECT text_no, stem, 1 FROM stems) GROUP BY ALL
)
