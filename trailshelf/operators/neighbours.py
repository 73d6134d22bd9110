"""Approximate nearest neighbour search over stores, by cosine similarity of their category mixes.

Stores are sorted into several random orderings that tend to place similar mixes close together. Each
ordering is split into fixed-size tiles, and stores are compared only within a tile. The cost per
store is therefore independent of the number of stores, even when many have identical mixes.

Recall is measured against a brute-force search for a sample of stores. Orderings are added until the
target recall is reached, which takes about eight for both 10,000 and 100,000 stores.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailshelf.operators.ranking import top_per_group, with_position
from trailshelf.operators.spreading import repartition_texts
from trailshelf.operators.stores import STORE_KEYS
from trailshelf.sources.scratch import (
    create_empty_table,
    materialize,
    materialize_with_metric,
    release,
)

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROBE_STORES = 1_000
ORDERS_PER_PASS = 8
MAX_PASSES = 50

# Each ordering sorts by the nearest of _ANCHORS random stores, with new anchors at each of _LEVELS sort levels.
_ANCHORS, _LEVELS = 8, 16
_TILE = ("order", "tile")
_MATCH_SCHEMA = "store_id bigint, neighbour_id bigint, similarity double"


def similar_stores(
    mixes: DataFrame,
    count: int = 5,
    tolerance: float = 0.01,
    recall: float = 0.98,
    tile_size: int = 1_024,
) -> DataFrame:
    """Return ``store_id, neighbour_rank, neighbour_id, similarity`` for ``count`` neighbours of each store.

    Each similarity is the pair's exact cosine similarity. For at least a ``recall`` fraction of the
    rows, measured on ``PROBE_STORES`` stores, it is at most ``tolerance`` below the similarity of the
    store's true neighbour at the same rank.
    """
    if tile_size <= 2 * count:
        raise ValueError(
            f"Tiles of {tile_size} stores are too small for {count} neighbours"
        )
    unit_vector_sql = """aggregate(mix, 0d, (total, share) -> total + share * share,
                             total -> transform(mix, share -> share / sqrt(total)))"""
    stores, store_count = materialize_with_metric(
        mixes.selectExpr("store_id", f"{unit_vector_sql} AS direction"), "directions"
    )
    neighbours = _rank_neighbours(
        create_empty_table(mixes.sparkSession, _MATCH_SCHEMA), count
    )
    if store_count < 2:
        return neighbours

    probes = stores.orderBy(F.xxhash64("store_id")).limit(PROBE_STORES).toArrow()
    ground_truth = materialize(
        _brute_force_search(probes, stores, count), "true-neighbours"
    )
    rng = np.random.default_rng(0)
    for _ in range(MAX_PASSES):
        anchors = rng.choice(
            _to_direction_matrix(probes), (ORDERS_PER_PASS, _LEVELS, _ANCHORS)
        )
        tiles = repartition_texts(
            tile_stores(stores, store_count, anchors, tile_size), _TILE, "hash"
        ).groupBy(*_TILE)
        matches = tiles.applyInArrow(
            lambda tile: _find_top_k_matches(tile, tile, count), _MATCH_SCHEMA
        )
        previous = neighbours
        neighbours = materialize(
            _rank_neighbours(matches.union(neighbours.drop("neighbour_rank")), count),
            "neighbours",
        )
        release(previous)
        if _compute_recall(neighbours, ground_truth, tolerance) >= recall:
            return neighbours
    raise RuntimeError(
        f"A recall of {recall} was not reached in {MAX_PASSES} passes; use larger tiles"
    )


def tile_stores(
    stores: DataFrame, store_count: int, anchors: np.ndarray, tile_size: int
) -> DataFrame:
    """Assign every store a ``tile`` in each ``order``. Tiles are evenly sized, with at most ``tile_size`` stores."""

    def add_sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            directions = _to_direction_matrix(batch)
            for order_idx, order_anchors in enumerate(anchors):
                keys = np.full(len(batch), order_idx)
                for level_anchors in order_anchors:
                    keys = keys * _ANCHORS + (directions @ level_anchors.T).round(
                        12
                    ).argmax(axis=1)
                yield batch.append_column("key", pa.array(keys))

    keyed_stores = stores.mapInArrow(
        add_sort_keys, "store_id bigint, direction array<double>, key bigint"
    )
    tile_sql = f"cast(position % {store_count} AS decimal(20)) * {math.ceil(store_count / tile_size)} div {store_count}"
    return with_position(
        keyed_stores, ["key", F.xxhash64("key", "store_id")], "position"
    ).selectExpr(
        "store_id",
        "direction",
        f"position div {store_count} AS order",
        f"{tile_sql} AS tile",
    )


def _brute_force_search(probes: pa.Table, stores: DataFrame, count: int) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PROBE_STORES):
                yield from _find_top_k_matches(
                    probes, batch.slice(start, PROBE_STORES), count
                ).to_batches()

    matches = stores.mapInArrow(search_batches, _MATCH_SCHEMA)
    return top_per_group(
        matches, STORE_KEYS, [F.desc("similarity")], count, "neighbour_rank"
    )


def _rank_neighbours(matches: DataFrame, count: int) -> DataFrame:
    deduplicated = repartition_texts(
        matches.repartition(*STORE_KEYS), STORE_KEYS, "hash"
    ).dropDuplicates(["store_id", "neighbour_id"])
    top_matches = top_per_group(
        deduplicated,
        STORE_KEYS,
        [F.desc("similarity"), "neighbour_id"],
        count,
        "neighbour_rank",
    )
    return top_matches.select(
        "store_id", "neighbour_rank", "neighbour_id", "similarity"
    )


def _compute_recall(
    neighbours: DataFrame, ground_truth: DataFrame, tolerance: float
) -> float:
    thresholds = F.broadcast(
        ground_truth.selectExpr(
            "store_id", "neighbour_rank", f"similarity - {tolerance}d - 1e-12 AS bar"
        )
    )
    return (
        neighbours.join(thresholds, ["store_id", "neighbour_rank"])
        .selectExpr("avg(int(similarity >= bar))")
        .first()[0]
    )


def _to_direction_matrix(stores: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pa.table(stores)["direction"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(stores), -1)
    )


def _find_top_k_matches(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, count: int
) -> pa.Table:
    """Return the ``count`` most similar candidates for each query store, excluding self-matches."""
    query_ids = queries["store_id"].to_numpy()
    candidate_ids = candidates["store_id"].to_numpy()
    cosines = np.minimum(
        _to_direction_matrix(queries) @ _to_direction_matrix(candidates).T, 1.0
    )
    cosines[query_ids[:, None] == candidate_ids] = -np.inf
    k = min(count, len(candidates))
    top_indices = np.argpartition(cosines, -k, axis=1)[:, -k:]
    similarities = np.take_along_axis(cosines, top_indices, axis=1).ravel()
    pairs = {
        "store_id": np.repeat(query_ids, k),
        "neighbour_id": candidate_ids[top_indices].ravel(),
    }
    return pa.table({**pairs, "similarity": similarities}).filter(
        np.isfinite(similarities)
    )
