"""Near-duplicate detection using SimHash (Charikar, 2002) and exact Hamming distance search.

Distinct fingerprints are compared in tiles using XOR and popcount. Tiles are ordered by popcount,
and a pair of tiles is skipped if their popcounts differ by more than the radius.

That pruning alone would still be quadratic. Fingerprints are therefore first assigned to shards of
bounded size, such that any two within the radius share a shard. This keeps the work per fingerprint
roughly constant.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trailshelf.llm.hamming_shards import shard_fingerprints
from trailshelf.llm.workers import map_text_blocks
from trailshelf.operators.components import connected_components
from trailshelf.operators.joins import salted_join
from trailshelf.settings import SHUFFLE_PARTITIONS
from trailshelf.sources.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42

TILE_ROWS = 256
SHARD_ROWS = 4096
_SHINGLE_BATCH_SIZE = 65_535
_TILE_PAIR_BATCH_SIZE = 32


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    # On bytes, lower() and split() handle only ASCII letters and ASCII whitespace.
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash from the bits set in more than half of the word shingles' XXH64 hashes.

    A text with fewer than ``shingle_words`` words is a single shingle. A text with no words has fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(b"".join(fingerprints), np.int64))

    return map_text_blocks(hash_batch, text, "bigint")


def find_pairs_within_radius(
    fingerprints: np.ndarray, left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield index pairs from ``left`` and ``right`` within Hamming distance ``radius``, one two-row array per tile pair.

    ``fingerprints`` must be unsigned and sorted by popcount, and both index arrays must be ascending.
    If the index arrays are equal, each pair of tiles is compared only once.
    """
    popcounts = np.bitwise_count(fingerprints).astype(np.int64)
    right_popcounts = popcounts[right]
    is_self_join = np.array_equal(left, right)
    for left_start in range(0, len(left), TILE_ROWS):
        left_tile = left[left_start : left_start + TILE_ROWS]
        first_candidate = (
            left_start
            if is_self_join
            else np.searchsorted(right_popcounts, popcounts[left_tile[0]] - radius)
        )
        candidates = right[
            first_candidate : np.searchsorted(
                right_popcounts, popcounts[left_tile[-1]] + radius, "right"
            )
        ]
        for right_start in range(0, len(candidates), TILE_ROWS):
            right_tile = candidates[right_start : right_start + TILE_ROWS]
            distances = np.bitwise_count(
                fingerprints[left_tile, None] ^ fingerprints[right_tile]
            )
            rows, columns = np.divmod(
                np.flatnonzero(distances <= radius), len(right_tile)
            )
            yield np.stack([left_tile[rows], right_tile[columns]])


def _leaders(size: int, edges: Iterable[np.ndarray]) -> np.ndarray:
    """Map each index below ``size`` to the smallest in its connected component. Edges are batched to limit memory."""
    parents = np.arange(size)
    for pairs in map(np.hstack, batched(edges, _TILE_PAIR_BATCH_SIZE)):
        while (pairs := parents[pairs[:, parents[pairs[0]] != parents[pairs[1]]]]).size:
            np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(parents, grandparents := parents[parents]):
                parents = grandparents
    return parents


def _link_shard_parts(part_pair: pa.Table, radius: int) -> pa.Table:
    """Return edges connecting near duplicates within one shard part or between two, at most one per fingerprint."""
    fingerprints = part_pair["fingerprint"].to_numpy().view(np.uint64)
    order = np.lexsort((fingerprints, np.bitwise_count(fingerprints)))
    fingerprints = fingerprints[order]
    parts = part_pair["part"].to_numpy()[order]
    left, right = (
        np.flatnonzero(parts == part_pair[side][0].as_py())
        for side in ("low_part", "high_part")
    )
    roots = _leaders(
        len(fingerprints), find_pairs_within_radius(fingerprints, left, right, radius)
    )
    signed = fingerprints.view(np.int64)
    component_min = signed.copy()
    np.minimum.at(component_min, roots, signed)
    needs_edge = signed != component_min[roots]
    return pa.table(
        {"one": signed[needs_edge], "other": component_min[roots][needs_edge]}
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return edges ``one, other`` with the same connected components as all ``fingerprint`` pairs within ``radius``.

    A shard that is still oversized is split into parts, and each pair of parts is compared in a separate task.
    """
    if not 0 <= radius < 64:
        raise ValueError(f"radius must be from 0 to 63, not {radius}")
    group_cols = ("shard", "low_part", "high_part")
    return (
        shard_fingerprints(fingerprints, radius, shard_rows)
        .selectExpr(
            "*",
            "pmod(hash(fingerprint), parts) AS part",
            "explode(sequence(0, parts - 1)) AS partner",
        )
        .withColumns(
            {
                "low_part": F.least("part", "partner"),
                "high_part": F.greatest("part", "partner"),
            }
        )
        .select(*group_cols, "part", "fingerprint")
        .repartition(SHUFFLE_PARTITIONS.value(fingerprints.sparkSession), *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(
            lambda part_pair: _link_shard_parts(part_pair, radius),
            "one bigint, other bigint",
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` per row, labelling each connected component by its smallest id.

    Two texts are connected if their fingerprints differ in at most ``radius`` bits. Texts are hashed
    once, in full, and never shuffled; a bit set in exactly half of the shingle hashes is left unset.
    Null, empty and blank texts have fingerprint 0 and are matched normally. Duplicate rows each get
    a result. Ids may be of any orderable type. Rows with null ids are matched normally, and
    ``component_id`` is null only if every id in the component is null. Other columns are ignored, and
    empty input produces empty output. ``shard_rows`` controls task size and does not affect the result.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    roots = connected_components(
        link_fingerprints(fingerprints, radius, shard_rows)
    ).toDF("fingerprint", "root")
    doc_roots = salted_join(fingerprints, roots, ["fingerprint"], "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    doc_roots = materialize(doc_roots, "rooted-fingerprints")
    component_ids = doc_roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return salted_join(doc_roots, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )
