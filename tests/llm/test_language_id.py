"""Test language identification: code lengths against a reference PPM coder, and held-out accuracy."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.examples import create_df
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    documents,
    sorted_ids,
    make_edge_case_docs,
    prose,
    to_string_array,
)
from trailshelf.llm import jobs
from trailshelf.llm.language_id import identify_languages, train_language_model

ORDER = 3
EXAMPLES = [(n, prose(n, 80, lang), lang) for lang in SYLLABLES for n in range(20)]


def context_byte_pairs(text: str) -> list[tuple[bytes, int]]:
    encoded = b"\xff" * ORDER + re.sub(
        rb"[^a-z\x80-\xff]+", b" ", text.lower().encode()
    ).lstrip(b" ")
    return [
        (encoded[position - ORDER : position], encoded[position])
        for position in range(ORDER, len(encoded))
    ]


def reference_code_bits(training_texts: list[str], text: str) -> float:
    counts = defaultdict(Counter)
    for context, symbol in (
        pair for example in training_texts for pair in context_byte_pairs(example)
    ):
        for start in range(ORDER + 1):
            counts[context[start:]][symbol] += 1
    bits = 0.0
    for context, symbol in context_byte_pairs(text):
        excluded = set()
        for start in range(ORDER + 1):
            candidates = {
                byte: count
                for byte, count in counts[context[start:]].items()
                if byte not in excluded
            }
            if candidates:
                bits -= math.log2(
                    candidates.get(symbol, len(candidates))
                    / (sum(candidates.values()) + len(candidates))
                )
            if symbol in candidates:
                break
            excluded |= set(candidates)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (None, "unlabelled words", None),
        (None, None, "aa"),
        (None, "", "bb"),
    ]
    return train_language_model(
        make_edge_case_docs(spark, EXAMPLES + ignored_rows), ORDER
    )


def test_code_lengths_match_reference_coder(model):
    texts = [
        prose(50, 30, "bb"),
        "",
        "x",
        "  QUE, 12 ñoño!",
        "日本語 bade",
        "bababababa",
    ]
    expected = [
        [
            reference_code_bits(
                [text for _, text, label in EXAMPLES if label == lang], text
            )
            for lang in SYLLABLES
        ]
        for text in texts
    ]
    assert model.code_lengths(to_string_array(texts)) == pytest.approx(
        np.array(expected)
    )


def test_pruned_trees_respect_node_limit_and_probabilities_sum_to_one(spark):
    pruned_model = train_language_model(
        create_df(spark, EXAMPLES, DOCUMENTS_SCHEMA), ORDER, max_nodes=300
    )
    assert 50 < sum(tree.node_count for tree in pruned_model.trees.values()) <= 300
    for tree in pruned_model.trees.values():
        for context in (b" ba", b"ich", b"xyz", b"\xff\xff\xff"):
            ngrams = (int.from_bytes(context) << 8) + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_pruning_preserves_code_lengths_of_retained_ngrams(spark):
    training_df = create_df(
        spark, [(0, "ab " * 50 + "ac ad ae af ag ah ", "aa")], DOCUMENTS_SCHEMA
    )
    full_tree, pruned_tree = (
        train_language_model(training_df, 1, max_nodes).trees["aa"]
        for max_nodes in (1000, 6)
    )
    retained_ngrams = np.array(
        [int.from_bytes(ngram) for ngram in (b"ab", b"b ", b" a")]
    )
    assert pruned_tree.node_count == 6 < full_tree.node_count
    assert pruned_tree.code_lengths(retained_ngrams) == pytest.approx(
        full_tree.code_lengths(retained_ngrams)
    )


def test_unused_node_budget_of_rare_languages_is_reallocated(spark):
    training_df = create_df(
        spark, EXAMPLES + [(n, "x", f"rare{n}") for n in range(30)], DOCUMENTS_SCHEMA
    )
    node_counts = {
        lang: tree.node_count
        for lang, tree in train_language_model(training_df, ORDER).trees.items()
    }
    capped_model = train_language_model(
        training_df, ORDER, max_nodes=sum(node_counts.values())
    )
    assert {
        lang: tree.node_count for lang, tree in capped_model.trees.items()
    } == node_counts


def test_prediction_uses_full_text(spark, model):
    texts = [prose(100, 12, lang) for lang in SYLLABLES] + [
        prose(1, 3000, "aa") + prose(2, 9000, "cc")
    ]
    assert collect_sorted_rows(
        identify_languages(documents(spark, texts), model), "doc_id", "lang_pred"
    ) == list(enumerate([*SYLLABLES, "cc"]))


def test_ties_resolve_to_first_language(model):
    tied_model = model._replace(
        trees={"xa": model.trees["aa"], "xb": model.trees["aa"]}
    )
    (prediction,) = tied_model.predict(to_string_array(["bade"])).to_pylist()
    assert (prediction["lang_pred"], prediction["score"]) == ("xa", 0.5)


def test_handles_edge_cases_and_empty_input(spark, model):
    results = identify_languages(make_edge_case_docs(spark), model).collect()
    assert sorted_ids(
        row for row in results if (row.lang_pred, row.score) == ("und", 0)
    ) == [None, 1, 2, 3]
    assert sorted_ids(
        row for row in results if row.lang_pred == "aa" and row.doc_id != 8
    ) == [None, 4, 4, 4, 6, 7]
    assert identify_languages(make_edge_case_docs(spark, []), model).isEmpty()
    empty_model = train_language_model(make_edge_case_docs(spark, []))
    assert empty_model.predict(to_string_array(["bade"])).field(
        "lang_pred"
    ).to_pylist() == ["und"]


def test_held_out_accuracy_meets_threshold(spark, sample_warehouse):
    ground_truth_df = spark.read.parquet(f"{sample_warehouse}/documents.parquet")
    held_out_df = (
        jobs.language_id(spark, sample_warehouse)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.97
