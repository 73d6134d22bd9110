"""Tests for toxicity scoring: the kernel against its definition, solver optimality, and model accuracy.

The insults and their obfuscations are synthetic test data.
"""

from __future__ import annotations

import itertools
import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.examples import create_df
from tests.llm.texts import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    sorted_ids,
    make_edge_case_docs,
    prose,
    to_string_array,
    insert_words,
)
from trailshelf.llm import jobs
from trailshelf.llm.sentence_svm import fit_sentence_svm, solve_svm
from trailshelf.llm.sentences import Sentences
from trailshelf.llm.string_kernel import DECAY, DEGREE, MAX_SKIPPED, Landmarks
from trailshelf.llm.toxicity import (
    label_sentences,
    score_toxicity,
    train_toxicity_model,
)

INSULTS = ["nitwit", "numbskull", "buffoon", "dimwit", "scoundrel"]
OBFUSCATIONS = {
    "plain": str,
    "shouted": str.upper,
    "spaced": " ".join,
    "dotted": ".".join,
    "inserted": lambda word: f"{word[:3]}x{word[3:]}",
    "doubled": lambda word: word[:2] + word[1:],
    "gapped": lambda word: word[:4] + word[5:],
}


def make_toxic_text(seed: int, obfuscate=str) -> str:
    return insert_words(
        prose(seed),
        list(map(obfuscate, random.Random(seed).choices(INSULTS, k=3))),
        seed,
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else prose(n)) for n in range(100, 500)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (1, 0),
        (2, 1),
        (4, 0),
        (4, 0),
        (6, None),
        (None, 1),
        (9999, 1),
    ]
    return train_toxicity_model(
        make_edge_case_docs(spark, rows + EDGE_CASE_ROWS),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def test_kernel_matches_definition_and_nystrom_is_exact_on_landmarks():
    def unit_vector(word):
        padded = b"\xff" + word.encode() + b"\xff"
        weights = Counter()
        for indices in itertools.combinations(range(len(padded)), 3):
            if (skipped := indices[2] - indices[0] - 2) <= MAX_SKIPPED:
                weights[bytes(padded[i] for i in indices)] += DECAY**skipped
        return Counter(
            {
                key: weight / math.hypot(*weights.values())
                for key, weight in weights.items()
            }
        )

    def reference_kernel(left, right):
        return (
            sum(
                weight * unit_vector(right)[key]
                for key, weight in unit_vector(left).items()
            )
            ** DEGREE
        )

    landmarks = Landmarks([*INSULTS, "a", "aaaa"])
    words = ["nitwit", "nitxwit", "ntwit", "a", "aaaaaaa", "übel"]
    expected = np.array(
        [
            [reference_kernel(word, landmark) for landmark in landmarks.words]
            for word in words
        ]
    )
    assert landmarks.kernel(to_string_array(words)) == pytest.approx(expected)
    features, landmark_features = (
        landmarks.kernel(to_string_array(batch)) @ landmarks.nystrom_map()
        for batch in (words, landmarks.words)
    )
    assert features @ landmark_features.T == pytest.approx(expected, abs=1e-9)


def test_solver_converges_to_optimum():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(300, 10))
    costs = rng.uniform(0.5, 3, 300)
    labels = np.sign(features[:, 0] + rng.normal(0, 0.3, 300) - 0.5)
    weights = solve_svm(features, labels, costs)
    hinge_losses = np.maximum(0, 1 - labels * (features @ weights - 1))
    assert weights == pytest.approx(
        features.T @ (costs * labels * hinge_losses), abs=1e-6
    )


def test_svm_learns_every_insult_in_large_vocabulary():
    rng = random.Random(0)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(600)]
    clean = Sentences.of(to_string_array(map(prose, range(100)))).to_arrow().flatten()
    sentences = pa.array([[insult] for insult in insults] + clean.to_pylist())
    svm = fit_sentence_svm(sentences, np.repeat([1, 0], [len(insults), len(clean)]))
    assert (
        min(svm.word_margins(to_string_array(insults)).to_pylist())
        > 0
        > max(svm.word_margins(clean.flatten()).to_pylist())
    )


def test_splits_sentences_and_normalizes_obfuscated_words():
    texts = [
        "",
        "12 !",
        "One, two. Three\nfour",
        "You N.I.T-W*I1T! A b c",
        "ä ö",
        "語" * 30,
    ]
    assert Sentences.of(to_string_array(texts)).to_arrow().to_pylist() == [
        *[[], [], [["one", "two"], ["three"], ["four"]]],
        *[[["you", "nitwit"], ["abc"]], [["äö"]], [["語" * 21, "語" * 9]]],
    ]


@pytest.mark.parametrize(
    "disguise", list(OBFUSCATIONS.values()), ids=list(OBFUSCATIONS)
)
def test_detects_obfuscated_insults_in_unseen_texts(model, disguise):
    assert (
        np.mean(
            model.scores(
                to_string_array(
                    make_toxic_text(seed, disguise) for seed in range(1000, 1100)
                )
            ).to_numpy()
            >= 0.5
        )
        >= 0.95
    )


def test_passes_unseen_clean_texts_and_detects_insults_at_end_of_long_text(model):
    assert (
        max(
            model.scores(
                to_string_array(prose(seed, seed % 300) for seed in range(1000, 1300))
            ).to_pylist()
        )
        < 0.5
    )
    assert (
        model.scores(to_string_array([f"{prose(1, 20_000)} {make_toxic_text(1)}"]))[
            0
        ].as_py()
        >= 0.5
    )


@pytest.mark.parametrize(
    "separator", [". ", " "], ids=["own sentences", "one sentence"]
)
def test_detects_individual_insults_that_always_cooccur_in_training(spark, separator):
    def make_text_with_all_insults(seed):
        return separator.join(
            f"{prose(10 * seed + n, 3)[:-1]} {insult}"
            for n, insult in enumerate(INSULTS)
        )

    rows = [
        (n, f"{prose(n)} {make_text_with_all_insults(n)}" if n % 5 == 0 else prose(n))
        for n in range(400)
    ]
    labels_df = create_df(spark, [(n, int(n % 5 == 0)) for n, _ in rows], LABELS_SCHEMA)
    trained_model = train_toxicity_model(make_edge_case_docs(spark, rows), labels_df)
    scores = trained_model.scores(
        to_string_array(insert_words(prose(1000), [insult]) for insult in INSULTS)
    ).to_pylist()
    assert [insult for insult, score in zip(INSULTS, scores) if score >= 0.5] == INSULTS
    assert trained_model.scores(to_string_array([prose(1000)]))[0].as_py() < 0.5


def test_labels_every_sentence_with_candidate_toxic_word_without_dropping_words(spark):
    text = "You nitwit. Good day. Good nitwit. You buffoon you dimwit scoundrel you."
    rows = [(n, 1, text) for n in range(5)] + [
        (n, 0, "Good day you.") for n in range(5, 20)
    ]
    toxic_df = label_sentences(
        create_df(spark, rows, "example bigint, label int, text string")
    ).filter("label = 1")
    expected = [
        "you nitwit",
        "good nitwit",
        "you buffoon you",
        "dimwit",
        "scoundrel you",
    ]
    assert Counter(" ".join(row.words) for row in toxic_df.collect()) == Counter(
        expected * 5
    )


def test_weakly_associated_word_is_labelled_toxic_only_without_stronger_candidate(
    spark,
):
    toxic_texts = ["Nitwit."] * 17 + ["Nitwit. Teapot."] * 3 + ["Buffoon."] * 3
    rows = [(n, 1, text) for n, text in enumerate(toxic_texts)] + [
        (n, 0, prose(n)) for n in range(50, 100)
    ]
    toxic_df = label_sentences(
        create_df(spark, rows, "example bigint, label int, text string")
    ).filter("label = 1")
    assert Counter(word for row in toxic_df.collect() for word in row.words) == {
        "nitwit": 20,
        "buffoon": 3,
    }


def test_handles_edge_cases_and_empty_input(spark, model):
    actual = score_toxicity(make_edge_case_docs(spark), model).collect()
    assert sorted_ids(row for row in actual if 0 <= row.score < 0.5) == sorted_ids(
        EDGE_CASE_ROWS
    )
    assert (
        actual[0].score == actual[1].score
        and actual[3].score == actual[4].score == actual[6].score
    )
    assert score_toxicity(make_edge_case_docs(spark, []), model).isEmpty()
    untrained_model = train_toxicity_model(
        make_edge_case_docs(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        untrained_model.scores(to_string_array([make_toxic_text(1)]))[0].as_py() < 0.5
    )


def test_accuracy_and_auc_on_held_out_sample_documents(spark, largest_warehouse):
    labels_df = spark.read.parquet(f"{largest_warehouse}/labels.parquet")
    rows = (
        jobs.toxicity_scores(spark, largest_warehouse)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    clean_scores, toxic_scores = (
        np.array([row.score for row in rows if row.toxic == label]) for label in (0, 1)
    )
    assert np.mean([row.predicted == row.toxic for row in rows]) >= 0.97
    assert np.mean(toxic_scores[:, None] > clean_scores) >= 0.95
