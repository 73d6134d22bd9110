"""Pack documents into training sequences, splitting only those longer than a sequence (Ding et al., 2024).

Pieces are hash-partitioned into shards of bounded size. Each shard is packed by an island-model
genetic algorithm: islands evolve in separate tasks, and each island's best packing migrates to
the next in a ring topology between epochs.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from trailshelf.llm.arrays import lengths_to_bounds, concat_ranges
from trailshelf.llm.bin_evolution import Island
from trailshelf.llm.tokenizing import Encoder
from trailshelf.llm.workers import (
    LARGE_BLOCK_BYTES,
    BroadcastModel,
    to_list_array,
    map_text_blocks,
    to_struct_array,
)
from trailshelf.operators.joins import KeySalter
from trailshelf.settings import SHUFFLE_PARTITIONS
from trailshelf.sources.scratch import materialize_with_metric

CAPACITY = 2048
EOS_TOKEN_ID = 0

_ISLAND_KEYS = ("shard", "island")
_POPULATION_SCHEMA = "shard bigint, island int, lengths array<int>, packing array<int>"


class SearchSettings(NamedTuple):
    """Genetic search parameters. Even an optimally packed shard wastes half a sequence on average.

    An island's epoch ends after ``children_per_epoch`` consecutive offspring fail to improve on its best packing.
    """

    shard_pieces: int = 8192
    islands: int = 4
    population: int = 6
    epochs: int = 3
    children_per_epoch: int = 20
    seed: int = 0


def _split_token_ids(
    token_ids: pa.ListArray, capacity: int, eos_token_id: int
) -> pa.ListArray:
    text_bounds = token_ids.offsets.to_numpy()
    flat_ids = np.insert(
        token_ids.values.to_numpy(), text_bounds[1:], eos_token_id
    ).astype("<u4", copy=False)
    token_counts = np.diff(text_bounds).astype(np.int64) + 1
    piece_counts = -(-token_counts // capacity)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(
        capacity, np.repeat(token_counts, piece_counts) - piece_indices * capacity
    )
    buffers = [
        None,
        pa.py_buffer(flat_ids.itemsize * lengths_to_bounds(lengths)),
        pa.py_buffer(flat_ids),
    ]
    piece_token_ids = pa.Array.from_buffers(
        pa.large_binary(), len(lengths), buffers
    ).cast(pa.binary())
    pieces = to_struct_array(
        piece=piece_indices.astype(np.int32),
        start=piece_indices * capacity,
        length=lengths,
        ids=piece_token_ids,
    )
    return to_list_array(lengths_to_bounds(piece_counts), pieces)


def split_into_pieces(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = CAPACITY,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split the result if it exceeds ``capacity``.

    Returns ``doc_id, piece, start, length, ids``, with ``ids`` encoded as little-endian uint32.
    A null or empty text produces one piece containing only the EOS token; a long text produces
    full pieces plus any remainder. Null document IDs are preserved, duplicate rows produce
    duplicate pieces, other columns are ignored, and empty input produces empty output.
    """
    broadcast_encoder = BroadcastModel(docs.sparkSession, encoder)
    result_type = (
        "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    )
    pieces = map_text_blocks(
        lambda texts: _split_token_ids(
            broadcast_encoder.get().encode(texts), capacity, eos_token_id
        ),
        "text",
        result_type,
        LARGE_BLOCK_BYTES,
    )
    # Use inline_outer because inline adds a filter that would tokenize every text twice.
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", F.inline_outer("pieces")
    )


def _assign_shards(df: DataFrame, pieces_per_shard: int) -> DataFrame:
    """Add a row hash (``lot``) and a ``shard`` derived from it, salting heavily duplicated rows to avoid skew."""
    df = df.withColumns(
        {
            "lot": F.xxhash64(F.to_json("carried")),
            "row_no": F.monotonically_increasing_id(),
        }
    )
    df, row_count = materialize_with_metric(df, "pieces")
    salter = KeySalter(df, ["lot"])
    shard_count = max(1, math.ceil(row_count / pieces_per_shard))
    return salter.spread(df).withColumn(
        "shard", F.pmod(F.xxhash64(*salter.join_keys), F.lit(shard_count))
    )


def _evolve_island(
    population: pa.Table, capacity: int, search: SearchSettings, epoch: int
) -> pa.Table:
    """Return an island's evolved population, plus a copy of its best packing to migrate to the next island."""
    shard_id = population["shard"][0].as_py()
    island_id = population["island"][0].as_py()
    lengths = population["lengths"].drop_null()[0].values.to_numpy()
    island = Island(
        lengths,
        capacity,
        np.random.default_rng([search.seed, shard_id, island_id, epoch]),
    )
    packings = sorted(
        (packing.values.to_numpy() for packing in population["packing"].drop_null()),
        key=bytes,
    )
    packings = packings or island.founders(search.population)
    survivors = island.evolve(packings, search.population, search.children_per_epoch)
    return pa.table(
        {
            "shard": [shard_id] * (len(survivors) + 1),
            "island": pa.array(
                [island_id] * len(survivors) + [(island_id + 1) % search.islands],
                pa.int32(),
            ),
            "lengths": pa.array(
                [lengths] + [None] * len(survivors), pa.list_(pa.int32())
            ),
            "packing": pa.array([*survivors, survivors[0]], pa.list_(pa.int32())),
        }
    )


def _run_epoch(
    population: DataFrame, capacity: int, search: SearchSettings, epoch: int
) -> DataFrame:
    # Islands are small but CPU-intensive, so set the partition count explicitly rather than by data size.
    islands = population.repartition(
        SHUFFLE_PARTITIONS.value(population.sparkSession), *_ISLAND_KEYS
    ).groupBy(*_ISLAND_KEYS)
    return islands.applyInArrow(
        lambda group: _evolve_island(group, capacity, search, epoch), _POPULATION_SCHEMA
    )


def _apply_best_packing(
    pieces: pa.Table, candidates: pa.Table, capacity: int
) -> pa.Table:
    """Assign sequence IDs and offsets from the shard's best packing across islands. Full pieces get their own sequence."""
    pieces = pieces.sort_by([("length", "ascending"), ("lot", "ascending")])
    lengths = pieces["length"].to_numpy()
    assignments = np.arange(len(lengths))
    if candidates.num_rows:
        island = Island(lengths[lengths < capacity], capacity, np.random.default_rng(0))
        packings = (packing.values.to_numpy() for packing in candidates["packing"])
        best_packing = min(
            packings, key=lambda packing: (island.cost(packing), bytes(packing))
        )
        assignments[: len(best_packing)] = best_packing
    order = np.lexsort((-lengths, assignments))
    offsets = np.empty_like(assignments)
    offsets[order] = (
        lengths_to_bounds(lengths[order])[:-1]
        - lengths_to_bounds(np.bincount(assignments, lengths))[assignments[order]]
    )
    sequence_ids = pc.add(pc.shift_left(pieces["shard"], 32), assignments)
    return pa.table(
        {"carried": pieces["carried"], "sequence_id": sequence_ids, "offset": offsets}
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    search: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, heuristically minimizing the number of sequences of size ``capacity``.

    Only ``length`` is required; values that are null or outside 1 to ``capacity`` raise an error.
    Other columns pass through, including nulls, but existing ``sequence_id`` and ``offset`` columns
    are overwritten. Duplicate rows are packed individually, ties are broken by row hash, and empty
    input produces empty output. Results are deterministic across retries and depend on input
    partitioning only when rows are heavily duplicated.
    """
    if min(search.shard_pieces, search.islands, search.population, search.epochs) < 1:
        raise ValueError(f"The sizes of a search must be positive: {search}")
    validated_length = f"if(length BETWEEN 1 AND {capacity}, int(length), raise_error('A length is not from 1 to {capacity}.'))"
    df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("carried"), F.expr(f"{validated_length} AS length")
    )
    df = _assign_shards(df, search.shard_pieces)
    population = (
        df.filter(f"length < {capacity}")
        .groupBy("shard")
        .agg(F.expr("sort_array(collect_list(length)) AS lengths"))
        .selectExpr(
            "*",
            f"explode(sequence(0, {search.islands - 1})) AS island",
            "cast(NULL AS array<int>) AS packing",
        )
    )
    for epoch in range(search.epochs):
        population = _run_epoch(population, capacity, search, epoch)

    schema = (
        StructType([df.schema["carried"]])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    shards = df.groupBy("shard").cogroup(population.groupBy("shard"))
    packed = shards.applyInArrow(
        lambda shard_rows, candidates: _apply_best_packing(
            shard_rows, candidates, capacity
        ),
        schema,
    )
    return packed.select("carried.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into ``sequence_id, ids, offsets``, where ``offsets`` marks piece starts for attention masks."""
    grouped = packed.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, ids))) AS members")
    )
    concatenated_ids = (
        "aggregate(members.ids, X'', (sequence, ids) -> concat(sequence, ids))"
    )
    return grouped.selectExpr(
        "sequence_id", f"{concatenated_ids} AS ids", "members.offset AS offsets"
    )


def packing_plan(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = CAPACITY,
    search: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return packed pieces with an ``ids_crc32`` checksum in place of ``ids``, to avoid storing or shuffling tokens."""
    pieces = (
        split_into_pieces(docs, encoder, capacity)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces, capacity, search)
