"""Test training, tuning, calibration and self-training against exact optima and held-out labels."""

from __future__ import annotations

import random
import time
from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.examples import DICTIONARY, create_df, write_warehouse
from trailshelf.learning import self_training

TOPICS = {
    "Books": ["books", "arts", "show"],
    "Home & Kitchen": ["home", "kitchen", "knives", "galleys"],
    "Tools": ["tools", "knife", "cases"],
}


def generate_labelled_trails() -> list[tuple]:
    rng, rows = random.Random(4), []
    all_words = [word for words in TOPICS.values() for word in words]
    for _ in range(400):
        label = rng.choice([*TOPICS, "Books"])
        words = rng.choices(
            TOPICS[label] * 5 + all_words + ["acme"], k=rng.randint(0, 4)
        )
        rows.append(
            (
                " > ".join(words),
                label if rng.random() < 0.9 else rng.choice(list(TOPICS)),
            )
        )
    edge_cases = [
        ("books", "Only held out"),
        ("home", "Rare"),
        (None, "Books"),
        ("books", None),
    ]
    return [(label_id, None, *row) for label_id, row in enumerate(edge_cases + rows)]


LABELLED = [
    (label_id, text, label)
    for label_id, _, text, label in generate_labelled_trails()
    if None not in (text, label)
]
TRAINING = [row for row in LABELLED if row[0] % 5]
HELD_OUT = [row for row in LABELLED if row[0] % 5 == 0]
CLASSES = sorted({label for *_, label in TRAINING})


def optimal_probabilities(loss_weight: float) -> np.ndarray:
    """Return held-out class probabilities at the exact optimum, found by Newton's method on dense matrices."""
    counts = Counter(
        name
        for _, text, _ in TRAINING
        for name in brute_force.features(text, DICTIONARY)
    )
    vocabulary = {
        name: index
        for index, name in enumerate(name for name in counts if counts[name] >= 3)
    }

    def build_design_matrix(rows):
        vectors = [
            brute_force.unit_vector(text, DICTIONARY, vocabulary) for _, text, _ in rows
        ]
        return np.array(
            [
                [vector.get(index, 0) for index in range(len(vocabulary))] + [1]
                for vector in vectors
            ]
        )

    x_train = build_design_matrix(TRAINING)
    penalty = np.diag([1.0] * len(vocabulary) + [0.0])
    sigmoids = []
    for name in CLASSES:
        y_train = np.array([label == name for *_, label in TRAINING])
        weights = np.zeros(len(penalty))
        for _ in range(60):
            probs = 1 / (1 + np.exp(-x_train @ weights))
            hessian = (
                loss_weight * (x_train.T * probs * (1 - probs)) @ x_train + penalty
            )
            weights -= 0.5 * np.linalg.solve(
                hessian, loss_weight * x_train.T @ (probs - y_train) + penalty @ weights
            )
        sigmoids.append(1 / (1 + np.exp(-build_design_matrix(HELD_OUT) @ weights)))
    return (np.array(sigmoids) / np.sum(sigmoids, axis=0)).T


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("labelled"), labelled_trails=generate_labelled_trails()
    )


def test_self_training_runs_scoring_jobs_sequentially(
    spark, classifier, monkeypatch, tmp_path
):
    events = []

    def make_scoring_stub(result):
        def score(*_):
            events.append("start")
            time.sleep(0.3)
            events.append("end")
            return result

        return score

    monkeypatch.setattr(self_training, "_guess", make_scoring_stub((None, (0, 0, 0))))
    monkeypatch.setattr(self_training, "_accuracy", make_scoring_stub((0, None)))
    labelled_df = create_df(
        spark,
        [(1, "books", "Books")],
        "label_id bigint, bread_crumbs string, label string",
    )
    self_training.self_train(
        labelled_df, labelled_df, labelled_df, classifier, str(tmp_path)
    )
    assert events == ["start", "end"] * 3
