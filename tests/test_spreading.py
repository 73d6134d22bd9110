"""Tests that the number of texts per scoring task stays bounded as the input grows, without changing results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_table, run_sql
from trailshelf.operators import neighbours, reestimation
from trailshelf.operators.features import aggregate_duplicate_texts
from trailshelf.operators.lexicon import Lexicon
from trailshelf.operators.propagation import propagate_to_unknown_trails
from trailshelf.operators.ranking import with_position
from trailshelf.operators.sampling import sample_by_items
from trailshelf.operators.spreading import repartition_texts
from trailshelf.operators.trails import build_row_aggregates
from trailshelf.plans.catalog import JOBS
from trailshelf.plans.statements import load_sql_statement
from trailshelf.settings import SCORING_BYTES_PER_TASK, SHUFFLE_PARTITIONS

SCORING_JOBS = [
    "sampled_store_distribution",
    "trail_score_cache",
    "feature_usage",
    "propagate_unknown_trails",
    "store_distribution_with_prior",
    "store_mix_reestimation",
    "store_probabilities",
    "category_top_stores",
    "store_focus",
    "store_segments",
    "store_totals",
    "similar_stores",
    "store_distribution",
    "category_summary",
    "misfiled_trails",
    "model_swap_store_changes",
    "off_profile_products",
    "category_cooccurrence",
]

MERGING_JOBS = [
    "propagate_unknown_trails",
    "store_distribution_with_prior",
    "store_mix_reestimation",
    "store_probabilities",
    "category_top_stores",
    "store_focus",
    "store_segments",
    "store_totals",
    "similar_stores",
    "store_distribution",
    "category_summary",
    "model_swap_store_changes",
    "off_profile_products",
    "category_cooccurrence",
]

# Spark's size estimate for one row of spark.range().
ROW_BYTES = 8


@pytest.fixture
def scored_tables(monkeypatch):
    """Capture every DataFrame passed to ``Lexicon.stems``, with its partitioning at that point."""
    captured_dfs, original_stems = [], Lexicon.stems

    def spy_stems(lexicon, texts_df, *columns):
        captured_dfs.append(texts_df)
        return original_stems(lexicon, texts_df, *columns)

    monkeypatch.setattr(Lexicon, "stems", spy_stems)
    return captured_dfs


@pytest.fixture
def plans_of(capsys):
    def explain(*dfs):
        for df in dfs:
            df.explain()
        return capsys.readouterr().out

    return explain


def make_skewed_listings(spark, count):
    """Create distinct trails where one store has half of the rows and every other store has five."""
    columns = (
        "if(id % 2 = 0, -1, id div 10) AS store_id",
        "'Books > ' || id AS bread_crumbs",
        "id + 1 AS no_items",
    )
    return spark.range(count).selectExpr(*columns)


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("name", SCORING_JOBS)
def test_scoring_partitions_scale_with_input_size(
    spark, awkward_warehouse, scored_tables, configure, name
):
    statement = load_sql_statement(name)
    expected = (
        run_sql(statement, awkward_warehouse)
        if statement
        else JOBS[name](spark, awkward_warehouse).toArrow()
    )
    scored_tables.clear()
    configure(SHUFFLE_PARTITIONS.key, 2)
    configure(SCORING_BYTES_PER_TASK.key, 500)
    assert_same_table(JOBS[name](spark, awkward_warehouse).toArrow(), expected)
    assert scored_tables and all(
        texts_df.rdd.getNumPartitions() > 2 for texts_df in scored_tables
    )


@pytest.mark.parametrize("count", [4_500, 18_000])
@pytest.mark.parametrize("method", ["score_totals", "score_distinct"])
def test_texts_per_task_stay_bounded_as_input_grows(
    spark, classifier, scored_tables, configure, method, count
):
    configure(SHUFFLE_PARTITIONS.key, 2)
    configure(SCORING_BYTES_PER_TASK.key, 500 * ROW_BYTES)
    getattr(classifier, method)(
        make_skewed_listings(spark, count), "bread_crumbs", ["store_id"]
    )
    partition_sizes = count_rows_per_partition(*scored_tables)
    assert sum(partition_sizes) == count and max(partition_sizes) < 750


def test_small_store_spans_at_most_two_partitions(spark, classifier, configure):
    configure(SCORING_BYTES_PER_TASK.key, 500 * ROW_BYTES)
    scored_df = classifier.score_totals(
        make_skewed_listings(spark, 6_000), "bread_crumbs", ["store_id"]
    )
    store_partitions_df = scored_df.select(
        "store_id", F.spark_partition_id()
    ).distinct()
    partitions_per_store = dict(
        store_partitions_df.groupBy("store_id").count().collect()
    )
    assert partitions_per_store.pop(-1) >= 5 and max(partitions_per_store.values()) <= 2


def test_partitions_are_not_coalesced_when_count_equals_shuffle_partitions(
    spark, configure
):
    num_partitions = spark.sparkContext.defaultParallelism + 1
    configure(SHUFFLE_PARTITIONS.key, num_partitions)
    configure(SCORING_BYTES_PER_TASK.key, 100 * ROW_BYTES)
    texts_df = (
        make_skewed_listings(spark, 100 * num_partitions)
        .groupBy("bread_crumbs")
        .count()
    )
    assert (
        len(
            count_rows_per_partition(
                repartition_texts(texts_df, ["bread_crumbs"], "hash")
            )
        )
        == num_partitions + 1
    )


def test_skips_repartition_for_small_or_unknown_size_input(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([("Books",)]), "bread_crumbs string"
    )
    for texts_df in (make_skewed_listings(spark, 1_000), unknown_size_df):
        assert repartition_texts(texts_df, ["bread_crumbs"], "hash") is texts_df


def test_sample_is_independent_of_partition_count(spark, configure):
    df = make_skewed_listings(spark, 20_000)
    expected = sample_by_items(df, 3).toArrow()
    configure(SCORING_BYTES_PER_TASK.key, 1_000 * ROW_BYTES)
    sample_df = sample_by_items(df, 3)
    assert len(count_rows_per_partition(sample_df)) == 20
    assert_same_table(sample_df.toArrow(), expected)


@pytest.mark.parametrize("name", MERGING_JOBS)
def test_job_range_partitions_before_aggregating(
    spark, awkward_warehouse, scored_tables, configure, plans_of, name
):
    configure(SHUFFLE_PARTITIONS.key, 1)
    configure(SCORING_BYTES_PER_TASK.key, 2_000)
    JOBS[name](spark, awkward_warehouse)
    plans = [
        plans_of(texts_df)
        for texts_df in scored_tables
        if "bread_crumbs" in texts_df.columns
    ]
    assert plans
    for plan in plans:
        aggregate_stage, _, scan_stage = plan.partition("Exchange rangepartitioning")
        assert "Aggregate" in aggregate_stage and "Exchange" not in aggregate_stage
        assert "FileScan" in scan_stage and not re.search(
            "Sort|Aggregate|Exchange", scan_stage
        )


@pytest.mark.parametrize(("store", "trail"), [("7", "'Home'"), ("NULL", "NULL")])
def test_hot_key_duplicates_are_aggregated_before_shuffle(
    spark, configure, plans_of, store, trail
):
    df = spark.range(20_000).selectExpr(
        f"if(id % 2 = 0, {store}, id div 100) AS store_id",
        f"if(id % 2 = 0, {trail}, 'Books > ' || id div 4) AS bread_crumbs",
        "id AS no_items",
    )
    expected_df = df.groupBy("store_id", "bread_crumbs").agg(*build_row_aggregates())
    configure(SHUFFLE_PARTITIONS.key, 2)
    configure(SCORING_BYTES_PER_TASK.key, 2_000 * ROW_BYTES)
    aggregated_df = aggregate_duplicate_texts(
        df, "bread_crumbs", ["store_id"], build_row_aggregates(), spread="range"
    )
    assert re.search(
        r"partial_count.*\n.*Sort .*\n(.*Project .*\n)*.*Filter \(xxhash64",
        plans_of(aggregated_df),
    )
    partition_sizes = count_rows_per_partition(aggregated_df)
    assert sum(partition_sizes) == 5_001 and max(partition_sizes) < 750
    assert_same_table(
        aggregated_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )


def test_propagation_deduplication_partitions_scale_with_input_size(
    spark, classifier, configure, plans_of
):
    trail = F.expr("if(no_items % 3 = 0, 'Acme ' || no_items % 50, bread_crumbs)")
    df = make_skewed_listings(spark, 2_000).withColumns(
        {"store_name": F.lit("shop"), "bread_crumbs": trail}
    )
    expected = propagate_to_unknown_trails(df, classifier, iterations=1).toArrow()
    configure(SHUFFLE_PARTITIONS.key, 1)
    configure(SCORING_BYTES_PER_TASK.key, 500 * ROW_BYTES)
    inferred_df = propagate_to_unknown_trails(df, classifier, iterations=1)
    scan_stage = (
        plans_of(inferred_df).partition("Range (")[0].rpartition("Exchange ")[2]
    )
    assert ", 4), REPARTITION_BY_NUM" in scan_stage and "Aggregate" not in scan_stage
    assert expected.num_rows == 50
    assert_same_table(inferred_df.toArrow(), expected)


def capture_materialized_tables(module, monkeypatch):
    """Return a list that captures every DataFrame ``module`` materializes, with its original query plan."""
    captured_dfs = []
    original_materialize = module.materialize

    def spy_materialize(df, purpose):
        captured_dfs.append(df)
        return original_materialize(df, purpose)

    monkeypatch.setattr(module, "materialize", spy_materialize)
    return captured_dfs


def test_reestimation_chunking_partitions_scale_with_input_size(
    spark, classifier, configure, monkeypatch, plans_of
):
    df = make_skewed_listings(spark, 2_000).withColumn("store_name", F.lit("shop"))
    expected = reestimation.reestimate_mixes(
        df, classifier, iterations=1, trails_per_chunk=100
    ).toArrow()
    configure(SHUFFLE_PARTITIONS.key, 1)
    configure(SCORING_BYTES_PER_TASK.key, 10_000)
    materialized_dfs = capture_materialized_tables(reestimation, monkeypatch)
    mixes_df = reestimation.reestimate_mixes(
        df, classifier, iterations=1, trails_per_chunk=100
    )
    chunk_shuffle_pattern = r"(?s)\[collect_list\(struct\(no_items.*?Exchange hashpartitioning\([^)]*, (\d+)\)"
    partition_counts = re.findall(
        chunk_shuffle_pattern, plans_of(*materialized_dfs, mixes_df)
    )
    assert len(partition_counts) == 2 and min(map(int, partition_counts)) > 2
    assert_same_table(mixes_df.toArrow(), expected)


def test_neighbour_search_partitions_scale_with_input_size(
    spark, configure, monkeypatch, plans_of
):
    mixes_df = spark.range(300).selectExpr(
        "id AS store_id", "array(1d, sqrt(id), 2 + sin(id)) AS mix"
    )
    expected = neighbours.similar_stores(mixes_df, tile_size=64).toArrow()
    configure(SHUFFLE_PARTITIONS.key, 1)
    configure(SCORING_BYTES_PER_TASK.key, 10_000)
    materialized_dfs = capture_materialized_tables(neighbours, monkeypatch)
    neighbours_df = neighbours.similar_stores(mixes_df, tile_size=64)
    shuffles = re.findall(r"Exchange .*", plans_of(materialized_dfs[-1]))
    assert len(shuffles) == 2 and all(
        "REPARTITION_BY_NUM" in shuffle for shuffle in shuffles
    )
    assert_same_table(neighbours_df.toArrow(), expected)


def test_row_numbering_partitions_scale_with_input_size(spark, configure):
    configure(SHUFFLE_PARTITIONS.key, 1)
    configure(SCORING_BYTES_PER_TASK.key, 4_000)
    numbered_df = with_position(spark.range(5_000), [F.desc("id")], "position")
    assert len(numbered_df.inputFiles()) > 4
    assert sorted(numbered_df.collect()) == [
        (row_id, 4_999 - row_id) for row_id in range(5_000)
    ]
