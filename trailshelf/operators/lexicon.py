"""The lexicon: a lookup table from every word form that a dictionary covers to its lemmas.

Suffix rules are applied in reverse to the lemmas once, so lemmatizing any amount of text is an
equi-join on the form.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailshelf.functions.text import is_token, tokens, words
from trailshelf.operators.joins import prepare_lookup_table
from trailshelf.sources.dictionary import EXCEPTION_FILES, INDEX_FILES


def _parse_dictionary_entries(
    dictionary_lines: DataFrame, file_names: Sequence[str]
) -> DataFrame:
    """Parse the word class and fields of each entry. Lines that start with a space are comments."""
    file_names_sql = ", ".join(f"'{name}'" for name in file_names)
    is_entry = f"file_name IN ({file_names_sql}) AND raw_line != '' AND NOT startswith(raw_line, ' ')"
    return dictionary_lines.filter(is_entry).selectExpr(
        "replace(replace(file_name, 'index.'), '.exc') AS word_class",
        "array_remove(split(raw_line, ' '), '') AS fields",
    )


def build_lexicon_forms(
    dictionary_lines: DataFrame, suffix_rules: DataFrame
) -> DataFrame:
    """Return all distinct ``form, lemma`` pairs.

    Within a word class, a form maps to its listed exceptions, to itself if it is a lemma
    and, unless it has an exception in that class, to the lemmas derived by suffix rules.
    """
    lemmas = _parse_dictionary_entries(dictionary_lines, INDEX_FILES).selectExpr(
        "word_class", "fields[0] AS lemma"
    )
    exceptions = _parse_dictionary_entries(
        dictionary_lines, EXCEPTION_FILES
    ).selectExpr(
        "word_class",
        "fields[0] AS form",
        "explode(slice(fields, 2, size(fields))) AS lemma",
    )
    inflections = (
        lemmas.join(suffix_rules, "word_class")
        .filter("endswith(lemma, ending)")
        .selectExpr(
            "word_class",
            "left(lemma, length(lemma) - length(ending)) || suffix AS form",
            "lemma",
        )
        .join(exceptions, ["word_class", "form"], "left_anti")
    )
    base_forms = lemmas.selectExpr("word_class", "lemma AS form", "lemma")
    return (
        base_forms.unionByName(exceptions)
        .unionByName(inflections)
        .select("form", "lemma")
        .distinct()
    )


@dataclass(frozen=True)
class Lexicon:
    """A materialized lookup table of the ``form, lemma`` pairs whose form is a valid token."""

    forms: DataFrame

    @classmethod
    def build(cls, dictionary_lines: DataFrame, suffix_rules: DataFrame) -> Lexicon:
        """Build the lexicon from a dictionary's ``file_name, raw_line`` rows and its suffix rules."""
        return cls(
            prepare_lookup_table(
                build_lexicon_forms(dictionary_lines, suffix_rules).filter(
                    is_token("form")
                ),
                "lexicon",
            )
        )

    @property
    def stored_tables(self) -> list[DataFrame]:
        """The scratch tables that this lexicon reads."""
        return [self.forms]

    @cached_property
    def fingerprint(self) -> str:
        """An order-independent digest of the ``form, lemma`` pairs."""
        totals = self.forms.selectExpr(
            "count(*)", "sum(cast(xxhash64(form, lemma) AS decimal(20, 0)))"
        ).first()
        return f"{totals[0]}:{totals[1]}"

    def stems(self, texts: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
        """Return ``keys, word_idx, stem`` for each lemma of each word.

        A word without a lemma, or a text without words, produces one row with a null stem.
        """
        exploded = texts.select(
            *keys, F.posexplode_outer(words(text_col)).alias("word_idx", "form")
        )
        return exploded.join(self.forms, "form", "left").select(
            *keys, "word_idx", F.expr("lemma AS stem")
        )


def tokenize(texts: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
    """Return ``keys, token_idx, token`` for every occurrence of a token."""
    return texts.select(
        *keys, F.posexplode(tokens(text_col)).alias("token_idx", "token")
    )


def lemmatize(
    texts: DataFrame, text_col: str, keys: Sequence[str], lexicon: Lexicon
) -> DataFrame:
    """Return ``keys, stems`` for every text: the lemmas of its tokens in order, or an empty array.

    ``keys`` must uniquely identify a row. Multiple lemmas of one token are sorted by code point.
    """
    ordered_stems = "sort_array(collect_list(struct(word_idx, stem)) FILTER (WHERE stem IS NOT NULL)).stem"
    return (
        lexicon.stems(texts, text_col, keys)
        .groupBy(*keys)
        .agg(F.expr(f"{ordered_stems} AS stems"))
    )
