"""Match queries to shelves within a tile by cosine similarity of their sparse unit vectors.

Each query is first scored against the few highest-weighted shelves for each of its features. The
unscanned weights give an upper bound on the similarity of any other shelf (Fagin, Lotem and Naor,
2001), so the full posting lists are scanned only if the query's match could still improve.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The first pass reads a feature's top weight bands in full, as long as they total at most this many shelves.
_LEADERS = 15
_BANDS = 256
# Queries with more features than this go straight to a full scan, which uses less memory at that size.
_MAX_FEATURES_TO_TRY = 256


class _InvertedIndex:
    """Inverted index of shelf weights, sorted by feature and then by shelf.

    Search methods identify each feature by its index in ``features``.
    """

    def __init__(self, shelves: pa.Table):
        row_indices, features, weights = _flatten_sparse_vectors(shelves)
        order = np.argsort(features, kind="stable")
        self._shelf_count = len(shelves)
        self._shelves = row_indices[order]
        self._weights = weights[order]
        self.features, feature_indices = np.unique(features[order], return_inverse=True)
        self._starts = feature_indices.searchsorted(np.arange(len(self.features) + 1))
        self._cells = feature_indices * self._shelf_count + self._shelves

        bands = feature_indices * (_BANDS + 1) - np.ceil(self._weights * _BANDS)
        is_top = (
            np.sort(bands).searchsorted(bands, "right") - self._starts[feature_indices]
            <= _LEADERS
        )
        self._leaders = np.split(
            self._shelves[is_top],
            feature_indices[is_top].searchsorted(np.arange(1, len(self.features))),
        )
        self.heaviest_unread = np.maximum.reduceat(
            self._weights * ~is_top, self._starts[:-1]
        )

    def best_leader(
        self, feature_indices: np.ndarray, weights: np.ndarray
    ) -> tuple[float, int]:
        """Return the similarity and index of the best match among the top-weighted shelves for a query's features."""
        candidates = np.sort(
            np.concatenate(
                [self._leaders[feature_idx] for feature_idx in feature_indices.tolist()]
            )
        )
        if not len(candidates):
            return 0.0, -1
        cells = feature_indices[:, None] * self._shelf_count + candidates
        positions = self._cells.searchsorted(cells, "right") - 1
        products = (
            weights[:, None]
            * self._weights[positions]
            * (self._cells[positions] == cells)
        )
        similarity, best_idx = _get_best_match(products.sum(axis=0))
        return similarity, candidates[best_idx]

    def best_of_all(
        self, feature_indices: np.ndarray, weights: np.ndarray
    ) -> tuple[float, int]:
        """Scan the full posting lists and return the similarity and index of a query's best shelf."""
        spans = list(
            map(
                slice,
                self._starts[feature_indices].tolist(),
                self._starts[feature_indices + 1].tolist(),
            )
        )
        products = np.concatenate(
            [
                weight * self._weights[span]
                for weight, span in zip(weights.tolist(), spans)
            ]
        )
        return _get_best_match(
            np.bincount(
                np.concatenate([self._shelves[span] for span in spans]), products
            )
        )


def _get_best_match(cosines: np.ndarray) -> tuple[float, int]:
    best_idx = np.minimum(cosines, 1, out=cosines).argmax()
    return cosines[best_idx], best_idx


def _flatten_sparse_vectors(
    vectors: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten sparse vectors into coordinate (COO) arrays of row indices, features and weights."""
    features, weights = (
        vectors[name].combine_chunks() for name in ("features", "weights")
    )
    row_indices = np.repeat(np.arange(len(vectors)), features.value_lengths())
    return row_indices, features.flatten().to_numpy(), weights.flatten().to_numpy()


def match_tile(
    queries: pa.Table, shelves: pa.Table, threshold: float, tolerance: float
) -> pa.Table:
    """Return ``shape, shelf, similarity`` for each query that matches a shelf with similarity above ``threshold``.

    Both tables have the array columns ``features`` and ``weights``. A match is at most ``tolerance``
    below the best in the tile. Ties among the evaluated shelves go to the highest ``shelf`` value.
    """
    similarities = np.zeros(len(queries))
    matches = np.full(len(queries), -1)
    if len(queries) and len(shelves):
        shelves = shelves.sort_by([("shelf", "descending")])
        index = _InvertedIndex(shelves)
        row_indices, features, weights = _flatten_sparse_vectors(queries)
        is_indexed = np.isin(features, index.features)
        row_indices = row_indices[is_indexed]
        feature_indices = index.features.searchsorted(features[is_indexed])
        weights = weights[is_indexed]
        max_unscanned_weights = index.heaviest_unread[feature_indices]
        unscanned_norms = np.sqrt(
            np.bincount(row_indices, weights * weights * (max_unscanned_weights > 0))
        )
        upper_bounds = np.minimum(
            np.bincount(row_indices, weights * max_unscanned_weights), unscanned_norms
        )
        query_indices, starts = np.unique(row_indices, return_index=True)
        for query_idx, start, end in zip(
            query_indices.tolist(),
            starts.tolist(),
            [*starts[1:].tolist(), len(row_indices)],
        ):
            vector = (feature_indices[start:end], weights[start:end])
            can_stop_early = False
            if upper_bounds[query_idx] and end - start <= _MAX_FEATURES_TO_TRY:
                similarity, shelf_idx = index.best_leader(*vector)
                can_stop_early = upper_bounds[query_idx] <= (
                    similarity + tolerance if similarity > threshold else threshold
                )
            similarities[query_idx], matches[query_idx] = (
                (similarity, shelf_idx)
                if can_stop_early
                else index.best_of_all(*vector)
            )
    matched_indices = np.flatnonzero((matches >= 0) & (similarities > threshold))
    columns = [
        queries["shape"].take(matched_indices),
        shelves["shelf"].take(matches[matched_indices]),
        similarities[matched_indices],
    ]
    return pa.table(columns, names=["shape", "shelf", "similarity"])
