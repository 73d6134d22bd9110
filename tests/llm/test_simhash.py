"""Tests for SimHash: fingerprints against Spark's XXH64, and groups against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.examples import create_df
from tests.llm.texts import documents, make_edge_case_docs, prose
from tests.test_families import reference_connected_components
from trailshelf.llm import hamming_shards, simhash
from trailshelf.llm.hamming_shards import shard_fingerprints
from trailshelf.llm.simhash import (
    find_pairs_within_radius,
    fingerprint,
    link_fingerprints,
    find_near_duplicate_groups,
)

ALL_BITS = 2**64 - 1


def brute_force_groups(fingerprints: dict, radius: int) -> dict:
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    shingles = {
        None: [],
        " \n": [],
        "ÄB": ["Äb"],
        "A b \x0b c": ["a b c"],
        "One two\tTHREE\r\nfour": ["one two three", "two three four"],
        "a a a a a b c": ["a a a", "a a a", "a a a", "a a b", "a b c"],
    }
    shingles_df = documents(spark, sum(shingles.values(), []))
    hashes = dict(shingles_df.selectExpr("text", "xxhash64(text)").collect())
    for text, actual in (
        documents(spark, shingles).select("text", fingerprint("text")).collect()
    ):
        votes = [
            sum(hashes[shingle] >> bit & 1 for shingle in shingles[text])
            for bit in range(64)
        ]
        assert actual & ALL_BITS == sum(
            (2 * count > len(shingles[text])) << bit for bit, count in enumerate(votes)
        )


@pytest.mark.parametrize(
    ("radius", "shard_rows"), [(0, 4096), (2, 4096), (2, 8), (5, 16)]
)
def test_connected_components_match_brute_force(spark, monkeypatch, radius, shard_rows):
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)
    rng = random.Random(radius)
    fingerprints = [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(400):
        base = fingerprints[2] if rng.random() < 0.4 else rng.choice(fingerprints)
        fingerprints.append(
            base
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 2)))
        )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = link_fingerprints(
        create_df(spark, zip(signed), "fingerprint bigint"), radius, shard_rows
    ).collect()
    assert reference_connected_components(signed, edges) == brute_force_groups(
        dict(zip(signed, signed)), radius
    )


def generate_similar_fingerprints(size: int, varying_bits: range) -> list[int]:
    """Return distinct fingerprints that differ only in ``varying_bits``, simulating near-duplicates."""
    patterns = random.Random(size).sample(range(2 ** len(varying_bits)), size)
    return [
        0xC0FFEE ^ sum((pattern >> i & 1) << bit for i, bit in enumerate(varying_bits))
        for pattern in patterns
    ]


@pytest.mark.parametrize("further_deals", [0, 4])
def test_resharding_dense_clusters_preserves_connectivity(
    spark, monkeypatch, further_deals
):
    monkeypatch.setattr(hamming_shards, "_MAX_FURTHER_DEALS", further_deals)
    fingerprints = [
        *generate_similar_fingerprints(1200, range(0, 54, 3)),
        *(~value for value in generate_similar_fingerprints(300, range(1, 49, 3))),
    ]
    edges = link_fingerprints(
        create_df(spark, zip(fingerprints), "fingerprint bigint"), 2, 16
    ).collect()
    groups = reference_connected_components(fingerprints, edges)
    assert groups == brute_force_groups(dict(zip(fingerprints, fingerprints)), 2)
    assert 300 < len(set(groups.values())) < 1300


def test_replication_factor_stays_bounded_as_cluster_grows(spark):
    def compute_replication_factor(size: int) -> float:
        sharded_df = shard_fingerprints(
            create_df(
                spark,
                zip(generate_similar_fingerprints(size, range(0, 63, 3))),
                "fingerprint bigint",
            ),
            2,
            64,
        )
        return sharded_df.groupBy().sum("parts").first()[0] / size

    assert (
        compute_replication_factor(16_000)
        < 1.5 * compute_replication_factor(2_000)
        < 12
    )


def test_most_tile_pairs_are_pruned():
    fingerprints = np.random.default_rng(1).integers(
        0, ALL_BITS, 40 * simhash.TILE_ROWS, np.uint64
    )
    fingerprints, all_indices = fingerprints[
        np.argsort(np.bitwise_count(fingerprints))
    ], np.arange(len(fingerprints))
    assert (
        sum(
            1
            for _ in find_pairs_within_radius(fingerprints, all_indices, all_indices, 2)
        )
        < 0.45 * 40 * 41 / 2
    )


def test_near_duplicates_use_min_doc_id_as_component_id(spark):
    texts = [
        prose(seed, 3000) + " edited" * edits for edits in range(4) for seed in range(5)
    ]
    actual = find_near_duplicate_groups(documents(spark, texts)).collect()
    groups = {row.doc_id: row.component_id for row in actual}
    assert groups == brute_force_groups(
        {row.doc_id: row.fingerprint for row in actual}, 2
    )
    assert set(groups.values()) == set(range(5))


def test_handles_edge_cases_and_empty_input(spark):
    assert collect_sorted_rows(
        find_near_duplicate_groups(make_edge_case_docs(spark)), "doc_id", "component_id"
    ) == [
        *[(None, None), (None, 1), (1, 1), (2, 1), (3, 1)],
        *[(4, 4), (4, 4), (4, 4), (6, 4), (7, 7), (8, 8)],
    ]
    assert find_near_duplicate_groups(make_edge_case_docs(spark, [])).isEmpty()
