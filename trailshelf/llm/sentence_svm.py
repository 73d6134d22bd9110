"""A string-kernel support vector machine (SVM) for labelled sentences, approximated with Nystroem landmarks.

A sentence's toxicity is its maximum word score, but its label does not identify that word. Training
therefore uses multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2002). Each iteration
finds the top-scoring word of every toxic sentence (its witness), uses the witnesses as landmarks,
and solves the resulting convex problem.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trailshelf.llm.arrays import lengths_to_bounds, owners
from trailshelf.llm.string_kernel import Landmarks

_ALTERNATIONS = 3
_NEWTON_STEPS = 200
# Number of hard negatives (the highest-scoring clean words) added to the training set per iteration.
_CLEAN_WORDS_ADDED = 1500


class SentenceSvm(NamedTuple):
    """A fitted SVM. A sentence is toxic if the largest of its ``word_margins`` is positive."""

    landmarks: Landmarks
    coefficients: np.ndarray

    def word_margins(self, words: pa.Array) -> pa.Array:
        """Return each word's margin. A word with no similarity to any landmark gets -1, the margin of clean text."""
        return pa.array(self.landmarks.weighted_kernel(words, self.coefficients) - 1)


def solve_svm(features: np.ndarray, signs: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Find the ``w`` minimising ``|w|^2 + sum(cost * max(0, 1 - sign * (features @ w - 1))^2)`` by Newton's method."""

    def hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - signs * (features @ weights - 1))

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + costs @ hinge_losses(weights) ** 2

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        support = np.flatnonzero(hinge_losses(weights))
        scaled = features[support] * np.sqrt(costs[support, None])
        targets = (1 + signs[support]) * np.sqrt(costs[support])
        step = (
            np.linalg.solve(
                np.eye(len(weights)) + scaled.T @ scaled, scaled.T @ targets
            )
            - weights
        )
        previous_objective = objective(weights)
        while objective(weights + step) > previous_objective:
            step /= 2
        weights = weights + step
        if previous_objective - objective(weights) <= 1e-6 * previous_objective:
            return weights
    raise RuntimeError(
        f"The support vector machine did not converge in {_NEWTON_STEPS} steps."
    )


def _top_k_indices(
    values: np.ndarray, candidates: np.ndarray, k: int | None = None
) -> np.ndarray:
    """Return the top ``k`` candidate indices in descending order of value, or all of them if ``k`` is ``None``."""
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]


def _augment_with_insertions(words: list[str], rng: np.random.Generator) -> list[str]:
    """Insert one noise character at a random position in each word, to make the model robust to obfuscation."""
    positions = (rng.integers(1, max(2, len(word))) for word in words)
    return [
        f"{word[:position]}\0{word[position:]}"
        for word, position in zip(words, positions)
    ]


def fit_sentence_svm(
    sentences: pa.ListArray,
    labels: np.ndarray,
    landmark_count: int = 512,
    cost: float = 10.0,
) -> SentenceSvm:
    """Fit an SVM to non-empty word lists labelled 1 (toxic) or 0 (clean). ``cost`` trades errors against margin.

    Every witness is both a training example and a landmark, because a word with no similar landmark cannot be learned.
    Clean words fill the landmarks up to ``landmark_count``, and always get at least half that many slots.
    """
    if not labels.any():
        return SentenceSvm(Landmarks([]), np.zeros(0))
    encoded = sentences.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    bounds = lengths_to_bounds(sentences.value_lengths().to_numpy())
    sentence_ids = owners(bounds)
    toxic_counts, clean_counts = (
        np.bincount(word_ids, labels[sentence_ids] == label) for label in (1, 0)
    )
    rng = np.random.default_rng(0)

    margins = toxic_counts / (toxic_counts + clean_counts + 2)
    clean_ids = _top_k_indices(
        clean_counts, np.flatnonzero(clean_counts > toxic_counts), _CLEAN_WORDS_ADDED
    )
    max_margins = np.full(len(vocabulary), -np.inf)
    for _ in range(_ALTERNATIONS):
        top_word_ids = word_ids[
            np.lexsort((-margins[word_ids], sentence_ids))[bounds[:-1]]
        ]
        witness_counts = np.bincount(
            top_word_ids[labels == 1], minlength=len(vocabulary)
        )
        toxic_ids = _top_k_indices(witness_counts, np.flatnonzero(witness_counts))
        landmark_ids = np.union1d(
            toxic_ids,
            _top_k_indices(
                max_margins,
                clean_ids,
                max(landmark_count - len(toxic_ids), landmark_count // 2),
            ),
        )
        landmarks = Landmarks(vocabulary.take(landmark_ids).to_pylist())

        toxic_words = vocabulary.take(toxic_ids).to_pylist()
        examples = pa.array(
            toxic_words
            + _augment_with_insertions(toxic_words, rng)
            + vocabulary.take(clean_ids).to_pylist()
        )
        signs = np.repeat([1, -1], [2 * len(toxic_ids), len(clean_ids)])
        counts = np.concatenate(
            [
                witness_counts[toxic_ids],
                witness_counts[toxic_ids] / 10,
                clean_counts[clean_ids],
            ]
        )
        feature_map = landmarks.nystrom_map()
        weights = solve_svm(
            landmarks.kernel(examples) @ feature_map, signs, cost * np.sqrt(counts)
        )
        svm = SentenceSvm(landmarks, feature_map @ weights)

        margins = svm.word_margins(vocabulary).to_numpy()
        max_margins = np.maximum(max_margins, margins)
        clean_ids = np.union1d(
            clean_ids,
            _top_k_indices(margins, np.flatnonzero(clean_counts), _CLEAN_WORDS_ADDED),
        )
    return svm
