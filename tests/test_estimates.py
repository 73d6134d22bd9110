"""Tests that jobs without a SQL reference match brute-force results within their stated error bounds."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tests import brute_force
from tests.awkward import generate_trail_rows
from tests.comparing import approx_rows, collect_sorted_rows
from tests.examples import (
    BOOKS,
    DICTIONARY,
    KITCHEN,
    MODEL,
    TOOLS,
    dictionary_rows,
    create_df,
    make_timestamp,
    write_warehouse,
)
from trailshelf.learning.subcategories import REMAINDER_NAME, discover_subcategories
from trailshelf.operators import alignment, neighbours
from trailshelf.operators.alignment import align_menus
from trailshelf.operators.market import (
    estimate_category_reach,
    estimate_confidence_quantiles,
)
from trailshelf.operators.reestimation import reestimate_mixes
from trailshelf.operators.sampling import estimate_distribution_from_sample
from trailshelf.operators.segments import segment_stores
from trailshelf.operators.trails import score_usable_rows
from trailshelf.plans.catalog import JOBS
from trailshelf.plans.warehouse import load_table_and_classifier

CATEGORY_IDS = (KITCHEN, BOOKS, TOOLS)


def probabilities(text):
    return np.array(brute_force.probabilities(text, DICTIONARY, MODEL))


def group_by_store(rows, featureless_too):
    """Group usable rows by store as ``(no_items, probabilities, store_name)`` tuples."""
    listings_by_store = defaultdict(list)
    for store_id, name, text, item_count, *_ in rows:
        if None not in (store_id, name, item_count) and text and item_count > 0:
            if featureless_too or brute_force.unit_vector(
                text, DICTIONARY, MODEL["vocabulary"]
            ):
                listings_by_store[store_id].append(
                    (item_count, probabilities(text), name)
                )
    return listings_by_store


def expected_distribution(listings):
    return sum(item_count * probs for item_count, probs, _ in listings) / sum(
        item_count for item_count, *_ in listings
    )


def create_distributions_df(spark, distributions):
    return create_df(
        spark, enumerate(distributions.tolist()), "store_id bigint, mix array<double>"
    )


def test_store_probabilities(spark, awkward_warehouse):
    expected = [
        (
            store_id,
            min(name for *_, name in listings),
            sum(item_count for item_count, *_ in listings),
            *expected_distribution(listings),
        )
        for store_id, listings in sorted(
            group_by_store(generate_trail_rows(), featureless_too=False).items()
        )
    ]
    assert collect_sorted_rows(
        JOBS["store_probabilities"](spark, awkward_warehouse)
    ) == approx_rows(expected)


def test_weight_by_items_multiplies_probabilities_by_item_count(
    spark, awkward_warehouse
):
    weighted_rows = JOBS["weight_by_items"](spark, awkward_warehouse).collect()
    assert len(weighted_rows) == sum(
        None not in row[:4] and row[2] != "" for row in generate_trail_rows()
    )
    for row in weighted_rows:
        weights = [row[f"w_{category_id}"] for category_id in CATEGORY_IDS]
        assert weights == pytest.approx(row.no_items * probabilities(row.bread_crumbs))


def test_sampling_is_exact_for_small_stores_and_within_tolerance_for_large_skewed_stores(
    spark, classifier
):
    rng = random.Random(2)
    texts = ["Books", "Home > Kitchen", "Acme", "Knives"]
    rows = [(10, "copies", "Books", 1)] * 3000 + [(10, "copies", "Home", 1)] * 2000
    rows += [(11, "one giant", f"Books {n}", 1) for n in range(1000)] + [
        (11, "one giant", "Home", 1000)
    ]
    rows += [(12, "at the limit", rng.choice(texts), n + 1) for n in range(200)]
    for store_id in range(20, 40):
        rows += [
            (store_id, "uneven", rng.choice(texts), int(rng.paretovariate(0.7)))
            for _ in range(600)
        ]
    rows += generate_trail_rows()

    estimates_df = estimate_distribution_from_sample(
        create_df(spark, rows, "breadcrumbs"), classifier
    )
    actual = {(row.store_id, row.category_id): row for row in estimates_df.collect()}
    listings_by_store = group_by_store(rows, featureless_too=True)
    assert set(actual) == set(itertools.product(listings_by_store, CATEGORY_IDS))
    for store_id, listings in listings_by_store.items():
        probs = [
            actual[store_id, category_id].probability for category_id in CATEGORY_IDS
        ]
        assert probs == pytest.approx(
            expected_distribution(listings), abs=1e-9 if len(listings) <= 200 else 0.1
        )
        assert sum(probs) == pytest.approx(1)
        assert actual[store_id, BOOKS].rows_used == min(len(listings), 200)
        assert actual[store_id, BOOKS].no_items == sum(
            item_count for item_count, *_ in listings
        )
    reordered_df = estimate_distribution_from_sample(
        create_df(spark, rows[::-1], "breadcrumbs").repartition(3), classifier
    )
    assert collect_sorted_rows(reordered_df) == approx_rows(
        sorted(map(tuple, actual.values()))
    )


@pytest.mark.parametrize(
    ("stores", "tolerance"), [(1, 0.01), (4, 0.01), (603, 0.01), (603, 0.0)]
)
def test_neighbours_are_within_tolerance_at_every_rank(spark, stores, tolerance):
    distributions = np.random.default_rng(1).dirichlet([0.3] * 8, stores)
    distributions[: stores // 3] = distributions[0]
    unit_vectors = distributions / np.linalg.norm(distributions, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    ranked_cosines = -np.sort(-cosines)

    actual = collect_sorted_rows(
        neighbours.similar_stores(
            create_distributions_df(spark, distributions),
            tolerance=tolerance,
            recall=1,
            tile_size=40,
        )
    )
    ranks = range(1, min(5, stores - 1) + 1)
    assert [row[:2] for row in actual] == list(itertools.product(range(stores), ranks))
    assert len(
        {(store_id, neighbour_id) for store_id, _, neighbour_id, _ in actual}
    ) == len(actual)
    for store_id, rank, neighbour_id, similarity in actual:
        assert similarity == pytest.approx(cosines[store_id, neighbour_id])
        assert similarity >= ranked_cosines[store_id, rank - 1] - tolerance - 1e-9


def test_comparisons_per_store_stay_constant_as_store_count_grows(spark, monkeypatch):
    original_tile_stores = neighbours.tile_stores
    pass_counts = defaultdict(int)

    def tile_stores_spy(stores, store_count, *args):
        pass_counts[store_count] += 1
        return original_tile_stores(stores, store_count, *args)

    monkeypatch.setattr(neighbours, "tile_stores", tile_stores_spy)
    for n_stores in (10_000, 160_000):
        distributions = np.random.default_rng(3).dirichlet([0.3] * 20, n_stores)
        actual = collect_sorted_rows(
            neighbours.similar_stores(
                create_distributions_df(spark, distributions)
            ).where("store_id < 200")
        )
        unit_vectors = distributions / np.linalg.norm(
            distributions, axis=1, keepdims=True
        )
        top_cosines = np.sort(
            np.partition(unit_vectors[:200] @ unit_vectors.T, -6)[:, -6:]
        )[:, -2::-1]
        assert (
            np.mean([row[-1] for row in actual] >= top_cosines.ravel() - 0.01) >= 0.95
        )
    assert pass_counts == {10_000: 1, 160_000: 1}


def test_menu_alignment_is_within_tolerance_of_best_match(spark, classifier):
    rng = random.Random(8)
    words = "home kitchen knives books arts art tools acme".split()
    texts = [" > ".join(rng.choices(words, k=rng.randint(1, 7))) for _ in range(900)]
    rows = [(7, "largest", text, 1) for text in texts[:500] if "tools" not in text]
    rows += [
        (store_id, "shop", text, 2)
        for store_id in (1, 1, 2)
        for text in rng.sample(texts, 120)
    ] + generate_trail_rows()[:500]
    vectors = {
        row[2]: brute_force.unit_vector(row[2], DICTIONARY, MODEL["vocabulary"])
        for row in rows
    }
    classes = {text: probabilities(text).argmax() for text in vectors}
    item_counts = defaultdict(int)
    for store_id, name, text, count, *_ in rows:
        if None not in (store_id, name, count) and count > 0 and vectors[text]:
            item_counts[store_id, text] += count
    reference_trails = [text for store_id, text in item_counts if store_id == 7]

    actual = align_menus(create_df(spark, rows, "breadcrumbs"), classifier).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, count) for key, count in item_counts.items() if key[0] != 7
    )
    assert len({(row.bread_crumbs, row.matched_trail) for row in actual}) == len(
        {row.bread_crumbs for row in actual}
    )
    assert any(row.matched_trail is None for row in actual)
    for _, text, _, category_id, matched_trail, similarity in actual:
        candidates = (
            trail for trail in reference_trails if classes[trail] == classes[text]
        )
        cosines = {
            trail: sum(
                x * vectors[trail].get(idx, 0) for idx, x in vectors[text].items()
            )
            for trail in candidates
        }
        max_cosine = max(cosines.values(), default=0)
        assert category_id == CATEGORY_IDS[classes[text]]
        if max_cosine > 0.5 + 1e-9:
            assert similarity == pytest.approx(
                cosines[matched_trail]
            ) and similarity > max(0.5, max_cosine - 0.02 - 1e-9)
        else:
            assert (matched_trail, similarity) == (None, None)


def test_menus_are_aligned_across_tiles_without_shuffling_pairs(
    spark, classifier, monkeypatch, capsys
):
    def explain_and_write(writer, *args, write=DataFrameWriter.parquet, **options):
        writer._df.explain()
        write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    monkeypatch.setattr(alignment, "SEEKERS_PER_TILE", 30)
    monkeypatch.setattr(alignment, "SHELVES_PER_TILE", 40)
    rng = random.Random(3)
    words = "books arts art knives home".split()
    texts = sorted(
        {
            " ".join(["books", *rng.choices(words, k=rng.randint(1, 9))])
            for _ in range(400)
        }
    )
    reference_trails = [text for i, text in enumerate(texts) if i % 3]
    query_trails = texts[::3]
    rows = [(1, "largest", text, 1) for text in reference_trails] + [
        (2, "shop", text, 1) for text in query_trails
    ]
    aligned_df = align_menus(
        create_df(spark, rows, "breadcrumbs"), classifier, tolerance=0
    )
    aligned_df.explain()
    assert not re.search(
        r"hashpartitioning\(shape#\d+, shelf#", capsys.readouterr().out
    )

    vectors = {
        text: brute_force.unit_vector(text, DICTIONARY, MODEL["vocabulary"])
        for text in texts
    }
    classes = {text: probabilities(text).argmax() for text in texts}
    actual = dict(collect_sorted_rows(aligned_df, "bread_crumbs", "similarity"))
    assert list(actual) == query_trails
    for text in query_trails:
        candidates = (
            vectors[trail]
            for trail in reference_trails
            if classes[trail] == classes[text]
        )
        max_cosine = max(
            (
                sum(x * candidate.get(idx, 0) for idx, x in vectors[text].items())
                for candidate in candidates
            ),
            default=0,
        )
        assert actual[text] == (
            pytest.approx(max_cosine) if max_cosine > 0.5 + 1e-9 else None
        )


def test_segmentation_raises_when_it_does_not_converge(spark):
    distributions_df = create_distributions_df(
        spark, np.random.default_rng(2).dirichlet([0.2] * 12, 400)
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        segment_stores(distributions_df, 12, unsettled_share=0, max_iterations=1)


@pytest.mark.parametrize("stores", [3, 400])
def test_segmentation_converges_and_is_no_worse_than_top_category_baseline(
    spark, stores
):
    distributions = np.random.default_rng(2).dirichlet([0.2] * 12, stores)
    distributions[: stores // 3 + 1] = distributions[0]
    _, segments, distances = map(
        np.array,
        zip(
            *collect_sorted_rows(
                segment_stores(create_distributions_df(spark, distributions), 12)
            )
        ),
    )

    def compute_squared_distances(labels):
        centroids = {
            label: distributions[labels == label].mean(axis=0) for label in set(labels)
        }
        assigned_distances = [
            np.sum((point - centroids[label]) ** 2)
            for point, label in zip(distributions, labels)
        ]
        return np.array(assigned_distances), np.min(
            [
                np.sum((distributions - centroid) ** 2, axis=1)
                for centroid in centroids.values()
            ],
            axis=0,
        )

    assigned_distances, nearest_distances = compute_squared_distances(segments)
    assert set(segments) <= set(range(8))
    assert distances == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.99
    top_categories = distributions.argmax(axis=1)
    most_common = np.argsort(-np.bincount(top_categories), kind="stable")[:7]
    assert (
        assigned_distances.sum()
        <= compute_squared_distances(
            np.where(np.isin(top_categories, most_common), top_categories, -1)
        )[0].sum()
        + 1e-9
    )


@pytest.mark.parametrize("warehouse", ["awkward_warehouse", "larger_warehouse"])
def test_reach_and_quantile_estimates_are_within_error_bounds(
    spark, request, warehouse
):
    df, classifier = load_table_and_classifier(
        spark, request.getfixturevalue(warehouse)
    )
    scored_df = (
        score_usable_rows(df, classifier)
        .select("*", classifier.model.category_id())
        .drop("margins", "probabilities")
    )
    scored_pdf = scored_df.toArrow().to_pandas()
    monthly_pdf = scored_pdf.assign(
        period=scored_pdf.crawled_at.dt.tz_convert("UTC").dt.strftime("%Y-%m")
    )
    groups = dict(iter(monthly_pdf.groupby(["category_id", "period"])))
    groups |= {
        (category_id, "all"): group
        for category_id, group in scored_pdf.groupby("category_id")
    }

    reach = estimate_category_reach(scored_df, classifier.model).collect()
    assert {(row.category_id, row.period) for row in reach} == set(groups)
    for row in reach:
        group = groups[row.category_id, row.period]
        assert row.row_count == len(group)
        assert row.trails == pytest.approx(
            group.bread_crumbs.nunique(), rel=0.05, abs=2
        )
        assert row.stores == pytest.approx(group.store_id.nunique(), rel=0.05, abs=2)

    quantiles = estimate_confidence_quantiles(scored_df, classifier.model).collect()
    assert len(quantiles) == 5 * scored_pdf.category_id.nunique()
    for row in quantiles:
        confidences = groups[row.category_id, "all"].confidence
        assert (
            np.mean(confidences < row.confidence - 1e-9)
            <= (row.quantile_percent + 1) / 100
        )
        assert (
            np.mean(confidences <= row.confidence + 1e-9)
            >= (row.quantile_percent - 1) / 100
        )


def test_reestimation_is_independent_of_chunk_size(spark, classifier):
    df = create_df(spark, generate_trail_rows(), "breadcrumbs")
    expected = collect_sorted_rows(reestimate_mixes(df, classifier, iterations=3))
    assert collect_sorted_rows(
        reestimate_mixes(df, classifier, iterations=3, trails_per_chunk=4)
    ) == approx_rows(expected)


def test_discovers_and_names_synthetic_subcategories(spark, tmp_path):
    ground_truth = {
        ("Kitchen", "cutlery"): ["fork", "spoon", "ladle", "tong"],
        ("Kitchen", "baking"): ["tin", "whisk", "mould", "sieve"],
        ("Kitchen", "coffee"): ["grinder", "press", "filter", "mug"],
        ("Books", "fiction"): ["crime", "romance", "fantasy", "horror"],
        ("Books", "science"): ["physics", "biology", "geology", "botany"],
    }
    trails = [
        f"{category} > {subcategory} > {first} & {second} sale"
        for (category, subcategory), terms in ground_truth.items()
        for first, second in itertools.combinations(terms, 2)
    ]
    trails += ["Books", "Acme", None]
    rows = [
        (store_id, "shop", trail, 2, None, make_timestamp())
        for trail in trails
        for store_id in (1, 1, 2)
    ]
    rows += [
        (3, "shop", f"Books > Housebrand {i}", 1, None, make_timestamp())
        for i in range(4)
    ]
    words = [
        word
        for (_, subcategory), terms in ground_truth.items()
        for word in (subcategory, *terms)
    ]
    lemmas = {"index.adj": ["sale", "housebrand", *words]}
    warehouse_dir = write_warehouse(
        tmp_path,
        breadcrumbs=rows,
        dictionary_lines=dictionary_rows(DICTIONARY | lemmas),
    )

    remainder, *clusters = (
        discover_subcategories(*load_table_and_classifier(spark, warehouse_dir))
        .sort("name")
        .collect()
    )
    assert (remainder.name, remainder.trails, remainder.no_items) == (
        REMAINDER_NAME,
        5,
        10,
    )
    assert sorted(
        (row.category.split()[-1], row.name.split(", ")[0]) for row in clusters
    ) == sorted(ground_truth)
    for row in clusters:
        assert (row.trails, row.stores, row.no_items) == (6, 2, 36)
        assert row.name.split(", ")[0] in row.example_trail
        assert 0.5 < row.cohesion <= 1


def test_discovers_many_noisy_overlapping_subcategories_with_defaults(spark, tmp_path):
    rng = random.Random(9)
    subcategories = [f"kind{i}" for i in range(15)]
    products = [f"item{i}" for i in range(4 * len(subcategories) + 2)]

    def make_trail(subcategory_idx):
        # Adjacent subcategories share two of their six products, and 20% of picks are drawn from all products as noise.
        leaves = [
            rng.choice(
                products[4 * subcategory_idx :][:6] if rng.random() < 0.8 else products
            )
            for _ in range(2)
        ]
        (label,) = rng.choices(
            [
                subcategories[subcategory_idx],
                f"{subcategories[subcategory_idx]}s",
                "sale",
            ],
            [5, 3, 2],
        )
        return f"Kitchen | {label} | {' & '.join(leaves)}"

    subcategory_indices = rng.choices(
        range(len(subcategories)), weights=range(10, 25), k=3000
    )
    rows = [
        (rng.randrange(9), "shop", make_trail(i), 1, None, make_timestamp())
        for i in subcategory_indices
    ]
    lemmas = {
        "index.verb": [
            *subcategories,
            *(f"{subcategory}s" for subcategory in subcategories),
            *products,
        ]
    }
    warehouse_dir = write_warehouse(
        tmp_path,
        breadcrumbs=[*rows, (1, "shop", "Kitchen", 5, None, make_timestamp())],
        product_listings=[
            (n, n % 100 or None, None, make_trail(n % 100 % len(subcategories)))
            for n in range(400)
        ],
        dictionary_lines=dictionary_rows(DICTIONARY | lemmas),
    )

    (metrics,) = JOBS["subcategory_agreement"](spark, warehouse_dir).collect()
    assert (
        metrics.products == 99
        and metrics.chance_agreement == pytest.approx(1 / 15, abs=0.01)
        and metrics.kappa > 0.75
    )

    *clusters, remainder = sorted(
        JOBS["discover_subcategories"](spark, warehouse_dir).collect()
    )
    assert sorted(cluster.name.split(", ")[0] for cluster in clusters) == sorted(
        subcategories
    )
    for subcategory, *leaves in (cluster.name.split(", ") for cluster in clusters):
        assert set(leaves) <= set(products[4 * subcategories.index(subcategory) :][:6])
    assert (remainder.name, remainder.no_items, remainder.cohesion) == (
        REMAINDER_NAME,
        5,
        None,
    )
    assert sum(row.item_share for row in [*clusters, remainder]) == pytest.approx(1)
