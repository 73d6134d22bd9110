"""Test store families and connected components against brute-force references."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.examples import create_df
from trailshelf.operators import families
from trailshelf.operators.components import connected_components
from trailshelf.operators.families import find_store_families
from trailshelf.settings import ROWS_PER_SALT


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def generate_edge_case_menus() -> dict[int, set[str]]:
    rng = random.Random(3)
    menus = [
        {f"pool {n}" for n in rng.sample(range(34), rng.randint(8, 18))}
        for _ in range(70)
    ]
    menus += [
        {f"chain {n}" for n in range(start, start + 12)} for start in range(0, 40, 4)
    ]
    menus += [{f"copy {n}" for n in range(15)} for _ in range(30)]
    menus += [
        {f"near {n}" for n in rng.sample(range(20), 17)} | {"Home", f"own {k}"}
        for k in range(150)
    ]
    menus += [{f"half {n}" for n in range(size)} for size in (9, 10, 20, 41)]
    rng.shuffle(menus)
    return dict(enumerate(menus, -10))


@pytest.mark.parametrize("salted_and_chunked", [False, True])
def test_families_match_all_pairs_comparison(
    spark, configure, monkeypatch, salted_and_chunked
):
    if salted_and_chunked:
        configure(ROWS_PER_SALT.key, 10)
        monkeypatch.setattr(families, "_CHUNK_TRAILS", 3)
    menus = generate_edge_case_menus()
    rows = [
        (store, trail)
        for store, menu in menus.items()
        for trail in [*menu, min(menu), "", None]
    ]
    rows += [(None, f"copy {n}") for n in range(15)]

    eligible_menus = {store: menu for store, menu in menus.items() if len(menu) >= 10}
    pairs = itertools.combinations(eligible_menus, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 2 * len(menus[a] & menus[b]) >= len(menus[a] | menus[b])
    ]
    family_ids = reference_connected_components(eligible_menus, edges)
    family_sizes = Counter(family_ids.values())
    assert collect_sorted_rows(
        find_store_families(
            create_df(spark, rows, "store_id bigint, bread_crumbs string")
        )
    ) == [
        (store, len(menu), family_ids[store], family_sizes[family_ids[store]])
        for store, menu in eligible_menus.items()
    ]


def test_candidate_count_is_subquadratic_for_unrelated_stores_with_small_trail_pool(
    spark, monkeypatch
):
    original_links = families._links
    candidate_counts = []

    def links_spy(candidates_df, *args):
        candidate_counts[-1] += candidates_df.count()
        return original_links(candidates_df, *args)

    monkeypatch.setattr(families, "_links", links_spy)
    for num_stores in (3000, 6000):
        has_trail = (
            np.random.default_rng(num_stores).random((num_stores, 120)).argsort() < 10
        )
        has_trail[:100, :90] = has_trail[100:200, :90]
        rows = [
            (store, f"pool {trail}") for store, trail in np.argwhere(has_trail).tolist()
        ]
        candidate_counts.append(0)
        families_df = find_store_families(
            create_df(spark, rows, "store_id bigint, bread_crumbs string")
        )

        sizes = has_trail.sum(axis=1)
        overlaps = has_trail.astype(np.float32) @ has_trail.T.astype(np.float32)
        is_linked = (3 * overlaps >= sizes + sizes[:, None]) & (
            np.minimum(sizes, sizes[:, None]) >= 10
        )
        expected = reference_connected_components(
            np.flatnonzero(sizes >= 10), np.argwhere(np.triu(is_linked, 1))
        )
        assert (
            dict(collect_sorted_rows(families_df, "store_id", "family_id")) == expected
        )
    assert candidate_counts[1] < 3 * candidate_counts[0]


def test_connected_components_on_long_shuffled_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_df(spark, edges, "one bigint, other bigint")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
