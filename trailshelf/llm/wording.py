"""Approximate template matching by edit distance, with an exact word-level diff for each match."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class TemplateMatch(NamedTuple):
    """A word span ``start:end`` and its minimal diff from the template, as deleted (-) and inserted (+) words."""

    start: int
    end: int
    differences: list[str]


def _compute_edit_distance_matrix(
    template: Sequence[str], text: Sequence[str]
) -> np.ndarray:
    """Return a matrix where ``[i, j]`` is the minimum edit distance from ``template[:i]`` to a span ending at ``j``."""
    word_ids = {word: idx for idx, word in enumerate(template)}
    text_word_ids = np.array([word_ids.get(word, -1) for word in text])
    insertion_costs = np.arange(len(text) + 1)
    distances = np.zeros((len(template) + 1, len(text) + 1), np.int64)
    for row, word in enumerate(template, 1):
        distances[row, 0] = row
        distances[row, 1:] = np.minimum(
            distances[row - 1, 1:] + 1,
            distances[row - 1, :-1] + (text_word_ids != word_ids[word]),
        )
        distances[row] = (
            np.minimum.accumulate(distances[row] - insertion_costs) + insertion_costs
        )
    return distances


def find_template_matches(
    template: Sequence[str], text: Sequence[str], max_edits: int
) -> Iterator[TemplateMatch]:
    """Yield spans of ``text`` within ``max_edits`` word edits of the template that end at a local distance minimum."""
    distances = _compute_edit_distance_matrix(template, text)
    for end in np.flatnonzero(distances[-1] <= max_edits).tolist():
        if (
            distances[-1, end] >= distances[-1, end - 1]
            or distances[-1, end] > distances[-1, end : end + max_edits + 1].min()
        ):
            continue
        row, column, differences = len(template), end, []
        while row:
            is_mismatch = not column or template[row - 1] != text[column - 1]
            if is_mismatch and distances[row, column] == distances[row - 1, column] + 1:
                differences.append(f"-{template[row - 1]}")
                row -= 1
            elif distances[row, column] == distances[row - 1, column - 1] + is_mismatch:
                differences += [
                    f"+{text[column - 1]}",
                    f"-{template[row - 1]}",
                ] * is_mismatch
                row, column = row - 1, column - 1
            else:
                differences.append(f"+{text[column - 1]}")
                column -= 1
        yield TemplateMatch(column, end, differences[::-1])
