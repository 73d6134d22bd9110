-- forms: every word form with its base forms.
dictionary_entries AS (
    SELECT word_class, file_name LIKE 'index.%' AS is_index, regexp_extract_all(raw_line, '[^ ]+') AS fields
    FROM dictionary_lines
    JOIN (SELECT unnest(['noun', 'verb', 'adj', 'adv']) AS word_class)
      ON file_name IN ('index.' || word_class, word_class || '.exc')
    WHERE raw_line != '' AND raw_line NOT LIKE ' %'
),
lemmas AS (SELECT word_class, fields[1] AS lemma FROM dictionary_entries WHERE is_index),
irregular AS (SELECT word_class, fields[1] AS form, unnest(fields[2:]) AS lemma FROM dictionary_entries WHERE NOT is_index),
regular AS (
    SELECT word_class, left(lemma, length(lemma) - length(ending)) || suffix AS form, lemma
    FROM lemmas JOIN suffix_rules USING (word_class) WHERE ends_with(lemma, ending)
),
forms AS MATERIALIZED (
    SELECT lemma AS form, lemma FROM lemmas
    UNION SELECT form, lemma FROM irregular
    UNION SELECT form, lemma FROM regular ANTI JOIN irregular USING (word_class, form)
)
