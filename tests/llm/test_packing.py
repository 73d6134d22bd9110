"""Test sequence packing: lossless token round trips, and search quality against best-fit decreasing and known optima."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from tests.comparing import collect_sorted_rows
from tests.examples import create_df
from tests.llm.test_token_counts import WORDS, reference_token_ids
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_edge_case_docs, prose
from trailshelf.llm.bin_evolution import Island
from trailshelf.llm.packing import (
    SearchSettings,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    packing_plan,
)
from trailshelf.llm.tokenizing import Encoder, resolve_vocabulary_path
from trailshelf.settings import ROWS_PER_SALT


def validate_and_count_sequences(pieces: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def generate_triplet_lengths(num_bins: int) -> list[int]:
    """Generate ``num_bins`` triplets of lengths that each sum to 1000, a hard case for greedy bin packing."""
    rng, lengths = random.Random(3), []
    for _ in range(num_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return lengths


def test_offspring_are_valid_packings_and_inherit_full_bins():
    lengths = np.array(generate_triplet_lengths(30))
    island = Island(lengths, 1000, np.random.default_rng(1))
    (greedy,), optimal = island.founders(1), np.arange(len(lengths)) // 3
    child = island.crossover(greedy, optimal)
    assert sum(len(set(bins)) == 1 for bins in child.reshape(-1, 3).tolist()) >= 8
    for _ in range(50):
        child = island.mutate(island.crossover(child, greedy))
        assert (
            child.min() == 0
            and 0 < island.loads(child).min()
            and island.loads(child).max() <= 1000
        )


def test_island_search_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    lengths = generate_triplet_lengths(60)
    island = Island(np.array(lengths), 1000, np.random.default_rng(0))
    assert island.cost(island.founders(1)[0])[0] >= 68
    pieces_df = create_df(spark, enumerate(lengths), "doc_id bigint, length bigint")
    packed = pack_pieces(
        pieces_df, 1000, SearchSettings(children_per_epoch=100)
    ).collect()
    assert validate_and_count_sequences(packed, 1000) <= 62
    assert collect_sorted_rows(
        pack_pieces(
            pieces_df.repartition(5), 1000, SearchSettings(children_per_epoch=100)
        )
    ) == sorted(packed)


def test_default_search_is_near_optimal_on_full_shard(spark):
    num_bins = SearchSettings().shard_pieces // 3
    pieces_df = create_df(
        spark,
        enumerate(generate_triplet_lengths(num_bins)),
        "doc_id bigint, length bigint",
    )
    packed = pack_pieces(pieces_df, 1000).collect()
    assert (
        len(packed) == 3 * num_bins
        and validate_and_count_sequences(packed, 1000) <= 1.02 * num_bins
    )


def test_documents_round_trip_across_multiple_shards(spark):
    texts = [prose(seed, seed % 50) for seed in range(150)] + [
        "a " * 31,
        "a " * 32,
        "a " * 63,
    ]
    pieces_df = split_into_pieces(
        documents(spark, texts), Encoder(resolve_vocabulary_path(WORDS)), capacity=32
    )
    packed_df = pack_pieces(pieces_df, 32, SearchSettings(shard_pieces=100))
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, _ in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    packed = sorted(packed_df.collect())
    for piece in packed:
        assert piece.start == len(restored[piece.doc_id]) == 32 * piece.piece
        restored[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    assert list(restored.values()) == [
        [*ids, 0] for ids in reference_token_ids(resolve_vocabulary_path(WORDS), texts)
    ]
    assert (
        validate_and_count_sequences(packed, 32)
        <= 1.03 * sum(piece.length for piece in packed) / 32
    )


def test_identical_pieces_are_salted_across_shards(spark, configure):
    configure(ROWS_PER_SALT.key, 100)
    packed = pack_pieces(
        spark.range(8000).selectExpr("5 AS length"),
        10,
        SearchSettings(shard_pieces=1000, epochs=1),
    ).collect()
    assert (
        len(packed) == 8000 and validate_and_count_sequences(packed, 10) <= 4000 + 8 / 2
    )
    assert max(Counter(piece.sequence_id >> 32 for piece in packed).values()) < 8000 / 3


def test_handles_edge_cases_and_empty_input(spark):
    encoder = Encoder(resolve_vocabulary_path(WORDS))
    plan = packing_plan(make_edge_case_docs(spark), encoder).collect()
    expected = Counter()
    for row, ids in zip(
        EDGE_CASE_ROWS,
        reference_token_ids(
            resolve_vocabulary_path(WORDS), [row[1] or "" for row in EDGE_CASE_ROWS]
        ),
    ):
        for index, piece in enumerate(
            np.split(np.array([*ids, 0], "<u4"), range(2048, len(ids) + 1, 2048))
        ):
            expected[row[0], index, 2048 * index, len(piece), zlib.crc32(piece)] += 1
    assert Counter(piece[:5] for piece in plan) == expected
    assert validate_and_count_sequences(plan, 2048) == -(
        -sum(piece.length for piece in plan) // 2048
    )
    assert packing_plan(make_edge_case_docs(spark, []), encoder).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(SparkRuntimeException, match="not from 1 to 10"):
        pack_pieces(create_df(spark, [(length,)], "length bigint"), 10)
