"""Test the quality classifier: features against plain Python, updates against the published FTRL rule, and accuracy."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.examples import create_df
from tests.llm.texts import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    sorted_ids,
    make_edge_case_docs,
    prose,
    to_string_array,
)
from trailshelf.llm import jobs, quality_classifier
from trailshelf.llm.quality_classifier import (
    FtrlSettings,
    hashed_ngrams,
    score_quality,
    train_quality_model,
)
from trailshelf.llm.rows import sample_labelled_docs


def example(seed: int) -> tuple[str, int]:
    """Return a synthetic ``(text, label)`` pair: clean prose or one of three low-quality variants."""
    text = prose(seed)
    low_quality_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"word{seed} " * 60,
    ]
    return (low_quality_texts[seed % 6], 0) if seed % 6 < 3 else (text, 1)


def make_labelled_docs(spark, seeds):
    texts, labels = zip(*map(example, seeds))
    return documents(spark, texts), create_df(spark, enumerate(labels), LABELS_SCHEMA)


def test_features_are_sqrt_of_unigram_and_bigram_frequencies():
    texts = ["", "one", "One two, two two one!! é é", prose(1)]
    features = hashed_ngrams(to_string_array(texts))
    for text, start, end in zip(
        texts, features.bounds, features.bounds[1:], strict=False
    ):
        words = re.findall(r"[0-9A-Za-zé]+|[^0-9A-Za-zé\s]+", text)
        counts = Counter(
            [
                *words,
                *(
                    pair if pair[0] != pair[1] else ()
                    for pair in itertools.pairwise(words)
                ),
            ]
        )
        expected = [
            math.sqrt(count / (counts.total() + 1)) for count in counts.values()
        ]
        assert sorted(features.values[start:end]) == pytest.approx(
            sorted([*expected, 1])
        )


def test_single_shard_training_matches_reference_ftrl(spark):
    docs, labels = make_labelled_docs(spark, range(30))
    ftrl = FtrlSettings(epochs=2)
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(i):
        if abs(z[i]) <= ftrl.l1:
            return 0
        return -(z[i] - math.copysign(ftrl.l1, z[i])) / (
            (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        )

    for _, label, text in (
        collect_sorted_rows(sample_labelled_docs(docs, labels, 100)) * ftrl.epochs
    ):
        x = dict(zip(*hashed_ngrams(to_string_array([text]))[:2]))
        w = {i: compute_weight(i) for i in x}
        error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - label
        for i in x:
            gradient = error * x[i]
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / ftrl.alpha * w[i]
            )
            n[i] += gradient**2

    weights = train_quality_model(docs, labels, ftrl=ftrl)
    assert weights[list(z)] == pytest.approx([compute_weight(i) for i in z], abs=1e-5)
    assert (
        set(np.flatnonzero(weights)) == {i for i in z if abs(z[i]) > ftrl.l1} < set(z)
    )


def test_multi_shard_model_classifies_unseen_texts(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "SHARD_BYTES", 30_000)
    weights = train_quality_model(*make_labelled_docs(spark, range(300)))
    docs, labels = make_labelled_docs(spark, range(1000, 1120))
    assert [
        (doc_id, int(score >= 0.7))
        for doc_id, score in collect_sorted_rows(score_quality(docs, weights))
    ] == collect_sorted_rows(labels)


def test_sampling_respects_limit_and_skips_missing_or_invalid_labels(spark):
    labels = create_df(
        spark,
        [(1, 0), (4, 1), (4, 1), (6, 1), (2, None), (3, 7), (None, 1), (99, 1)],
        LABELS_SCHEMA,
    )
    assert collect_sorted_rows(
        sample_labelled_docs(make_edge_case_docs(spark), labels, 100), "label", "text"
    ) == sorted([(0, ""), (1, prose(4)), (1, prose(5))])
    assert sample_labelled_docs(*make_labelled_docs(spark, range(50)), 10).count() == 10


def test_handles_edge_cases_and_empty_input(spark):
    labels = create_df(
        spark, [(1, 0), (2, 0), (4, 1), (7, 1), (8, None), (None, 0)], LABELS_SCHEMA
    )
    weights = train_quality_model(make_edge_case_docs(spark), labels)
    results = score_quality(make_edge_case_docs(spark), weights).collect()
    assert sorted_ids(row for row in results if 0 <= row.score <= 1) == sorted_ids(
        EDGE_CASE_ROWS
    )
    assert (
        results[0].score
        == results[1].score
        < results[3].score
        == results[4].score
        == results[6].score
    )
    assert score_quality(make_edge_case_docs(spark, []), weights).isEmpty()
    assert not train_quality_model(make_edge_case_docs(spark, []), labels).any()


def test_held_out_accuracy_meets_threshold(spark, larger_warehouse):
    labels = spark.read.parquet(f"{larger_warehouse}/labels.parquet")
    held_out_df = (
        jobs.quality_scores(spark, larger_warehouse)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.96
