"""Tests for quality rules: counts against a Python reference, sketches against exact quantiles, and outlier thresholds."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.examples import create_df
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    sorted_ids,
    make_edge_case_docs,
    prose,
)
from trailshelf.llm import quantile_sketch
from trailshelf.llm.quality_rules import evaluate_quality, measure_texts

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(words) < 10 or 100 * len(
        repeated
    ) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\r\n",
        "\t\x0b\x0c",
        "😀#",
        " ",
        "<|>",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    five_gram = "one two three four five "
    texts += [
        "a " * 5,
        "a " * 6,
        five_gram + prose(1, 40) + " " + five_gram,
        five_gram + prose(1, 39) + " " + five_gram,
    ]
    assert collect_sorted_rows(
        measure_texts(documents(spark, texts)), "doc_id", *COUNT_COLUMNS
    ) == [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert [reference_counts(text)[-1] for text in texts[-2:]] == [False, True]


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values = np.random.default_rng(1).lognormal(0, 3, 2000)
    df = create_df(
        spark,
        [(0, n % 7, value) for n, value in enumerate([*values, None])],
        "key int, part int, x double",
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketches(df, ["key", "part"], "x"), ["key"]
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        quantile_sketch.build_sketches(df, ["key"], "x")
    )
    ((_, weight, *estimates),) = quantile_sketch.estimate_quantiles(
        merged_df, ["key"], {"low": 0.01, "mid": 0.5, "top": 1}
    ).collect()
    assert weight == 2000
    assert estimates == pytest.approx(
        np.quantile(values, [0.01, 0.5, 1], method="inverted_cdf"), rel=0.01
    )


def test_thresholds_are_per_group_and_small_sources_fall_back_to_language(spark):
    def make_markup(seed):
        return prose(seed).replace(" ", "; <a> ")

    rows = [(n, prose(n), "aa", None) for n in range(200)] + [
        (n, make_markup(n), "aa", "forum") for n in range(200, 260)
    ]
    rows += [
        (300, make_markup(0), "aa", None),
        (301, prose(0).upper(), "aa", None),
        (302, make_markup(0), "aa", "small"),
    ]
    rows += [(303, prose(0), "aa", "small"), (304, make_markup(0), None, "small")]
    rejected = dict(
        collect_sorted_rows(
            evaluate_quality(create_df(spark, rows, DOCUMENTS_SCHEMA)).filter(
                "NOT kept"
            ),
            "doc_id",
            "outliers",
        )
    )
    assert sorted(rejected) == [300, 301, 302]
    assert "symbol_share" in rejected[300] and rejected[301] == "capital_share"


def test_heavy_duplication_does_not_reject_normal_texts(spark):
    assert (
        evaluate_quality(
            documents(spark, [prose(0)] * 900 + list(map(prose, range(100))))
        )
        .filter("NOT kept")
        .isEmpty()
    )


def test_handles_edge_cases_and_empty_input(spark):
    actual = (
        evaluate_quality(make_edge_case_docs(spark))
        .select("doc_id", *COUNT_COLUMNS, "kept")
        .collect()
    )
    assert Counter(row[:-1] for row in actual) == Counter(
        (row[0], *reference_counts(row[1])) for row in EDGE_CASE_ROWS
    )
    assert sorted_ids(row for row in actual if row.kept) == [None, 4, 4, 4, 6, 7]
    assert evaluate_quality(make_edge_case_docs(spark, [])).isEmpty()


def test_measure_texts_plan_has_no_python_udf_or_shuffle(spark, capsys):
    docs_df = spark.range(9).selectExpr(
        "id AS doc_id", "string(id) AS text", "'' AS lang", "'' AS source"
    )
    measure_texts(docs_df).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
