"""Test scalability on a cluster: shuffle counts, partition skew and broadcast limits."""

from __future__ import annotations

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.awkward import TEXTS
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.examples import (
    DICTIONARY,
    EXPORTED_TRAILS,
    MODEL,
    export_line,
    create_df,
    write_files,
)
from trailshelf import Classifier, analysis
from trailshelf.operators.features import index_features
from trailshelf.operators.joins import salted_join_with_counts, salted_join
from trailshelf.operators.ranking import top_per_group, with_position
from trailshelf.plans.catalog import JOBS
from trailshelf.plans.statements import load_sql_statement
from trailshelf.settings import BROADCAST_LIMIT, ROWS_PER_SALT
from trailshelf.sources.model_files import load_model


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(configure):
    """Force small tables through the execution paths used for large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure(ROWS_PER_SALT.key, 5)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("tokenize", 0),
        ("categorize", 1),
        ("vectorize", 1),
        ("store_distribution", 2),
        ("store_coverage", 2),
    ],
)
def test_scoring_has_expected_shuffle_count_and_stays_in_jvm(
    spark, awkward_warehouse, plan_of, name, shuffles
):
    plan = plan_of(JOBS[name](spark, awkward_warehouse))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name",
    ["store_menu_tree", "misfiled_trails", "explain_predictions", "model_transitions"],
)
def test_plan_branches_share_one_scan(
    spark, awkward_warehouse, plan_of, configure, name
):
    configure("spark.sql.adaptive.enabled", False)
    assert (
        len(
            re.findall(
                r"FileScan.*bread_crumbs", plan_of(JOBS[name](spark, awkward_warehouse))
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "category_summary",
        "feature_usage",
        "misfiled_trails",
        "sampled_store_distribution",
        "store_distribution",
        "store_distribution_with_prior",
        "store_focus",
    ],
)
def test_scoring_does_not_group_by_text_and_feature(
    spark, awkward_warehouse, plan_of, name
):
    groupings = re.findall(
        r"Aggregate\(keys?=\[(.*?)\]", plan_of(JOBS[name](spark, awkward_warehouse))
    )
    text_groupings = [keys for keys in groupings if "text_key" in keys]
    assert text_groupings and not any("feature_idx" in keys for keys in text_groupings)


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_warehouse, plan_of, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = plan_of(JOBS["store_distribution"](spark, awkward_warehouse))
    (scan,) = re.findall(r"FileScan.*breadcrumbs\.parquet.*", plan)
    assert "GreaterThan(no_items,0)" in scan
    assert "crawled_at" not in scan


@pytest.mark.parametrize(
    "name",
    ["breadcrumb_predictions", "off_profile_products", "propagate_unknown_trails"],
)
def test_results_match_sql_with_salting_and_without_broadcasts(
    spark, awkward_warehouse, as_if_large, configure, name
):
    configure(BROADCAST_LIMIT.key, 0)
    assert_same_table(
        JOBS[name](spark, awkward_warehouse).toArrow(),
        run_sql(load_sql_statement(name), awkward_warehouse),
    )


def test_model_over_size_limit_is_not_broadcast(
    spark, awkward_warehouse, plan_of, configure
):
    configure(BROADCAST_LIMIT.key, 0)
    assert "Broadcast" not in plan_of(JOBS["categorize"](spark, awkward_warehouse))


def test_bag_of_words_is_not_shuffled_when_broadcast_is_disabled(
    spark, awkward_warehouse, configure, capsys
):
    configure(BROADCAST_LIMIT.key, 0)
    JOBS["categorize"](spark, awkward_warehouse).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert any("stem#" in columns for columns in shuffle_inputs)
    assert not any(re.search("stems#|counts#", columns) for columns in shuffle_inputs)


def test_many_classes_are_scored_in_blocks_with_bounded_plan_width(
    spark, classifier, plan_of
):
    rng, classes = random.Random(1), range(1000)
    blocks = (
        {str(rng.randrange(9)): rng.uniform(-3, 3)} if index % 37 == 5 else {}
        for index in classes
    )
    model_dict = MODEL | {
        "classes": {index: index for index in classes},
        "class_names": {index: f"class {index}" for index in classes},
        "intercept": [rng.uniform(-3, 0) for _ in classes],
        "coefficients": {
            index: {"size": 0, "class_coefficients": block}
            for index, block in enumerate(blocks)
        },
    }
    wide_classifier = Classifier(
        load_model(
            create_df(spark, [("m", json.dumps(model_dict))], "model_files"), "m"
        ),
        classifier.lexicon,
    )
    scored_df = wide_classifier.score_by_key(
        create_df(spark, enumerate(TEXTS), "id bigint, text string"), "text", ["id"]
    )
    assert plan_of(scored_df).count("partial_sum") < 50
    for row in scored_df.collect():
        assert row.probabilities == pytest.approx(
            brute_force.probabilities(TEXTS[row.id], DICTIONARY, model_dict)
        )
        assert (
            row.density
            == len(
                brute_force.unit_vector(TEXTS[row.id], DICTIONARY, MODEL["vocabulary"])
            )
            / 10
        )


def test_analyze_joins_rows_to_scores_once(classifier, plan_of, tmp_path, monkeypatch):
    written_dfs = []
    for name in ("materialize", "publish"):

        def record_and_write(df, destination, original_write=getattr(analysis, name)):
            written_dfs.append(df)
            return original_write(df, destination)

        monkeypatch.setattr(analysis, name, record_and_write)
    exports = write_files(
        tmp_path / "exports", {"a.json": map(export_line, EXPORTED_TRAILS)}
    )
    analysis.analyze(exports, *(str(tmp_path / name) for name in "abc"), classifier)
    assert sum("Join" in plan_of(df) for df in written_dfs) == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    key_expr = "CASE WHEN id < 90 THEN 0 WHEN id < 190 THEN id % 7 END AS key"
    facts_df = spark.range(200).selectExpr(key_expr, "id % 50 AS value")
    lookup_df = create_df(
        spark,
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (99, "e")],
        "key int, tag string",
    )
    assert collect_sorted_rows(
        salted_join(facts_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(facts_df.join(lookup_df, "key", how))


def test_salted_join_distributes_identical_rows_across_partitions(
    spark, as_if_large, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    skewed_df = spark.range(0, 6400, numPartitions=64).selectExpr(
        "least(id, 0L) AS key"
    )
    joined_df = salted_join(skewed_df, spark.range(100_000).toDF("key"), ["key"])
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6400 and max(partition_sizes) < 6400 / 3


def test_score_rows_scans_input_once_to_score_and_once_to_join(
    spark, classifier, plan_of, configure, tmp_path
):
    configure("spark.sql.adaptive.enabled", False)
    create_df(spark, enumerate(TEXTS), "id bigint, title string").write.parquet(
        str(tmp_path / "titles")
    )
    titles_df = spark.read.parquet(str(tmp_path / "titles"))
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "planning")
    scored_df = classifier.score_rows(titles_df, "title")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not tracker.getJobIdsForGroup("planning")
    assert len(re.findall(r"FileScan.*title", plan_of(scored_df))) == 2


def test_score_rows_distributes_hot_key_across_partitions(
    spark, classifier, as_if_large
):
    skewed_df = spark.range(0, 6400, numPartitions=64).selectExpr(
        "if(id < 0, '', 'home') AS text"
    )
    scored_df = classifier.score_rows(skewed_df, "text")
    partition_sizes = [
        count
        for _, count in scored_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6400 and max(partition_sizes) < 6400 / 3


def test_salted_join_with_counts_keeps_all_matches_when_hot_keys_exceed_broadcast_cap(
    spark, as_if_large
):
    facts_df = spark.range(3000).selectExpr("floor(sqrt(id)) AS key", "id % 2 AS value")
    key_counts_df = facts_df.groupBy("key").count()
    lookup_df = key_counts_df.where("key != 7").selectExpr("*", "-key AS tag")
    joined_df = salted_join_with_counts(
        facts_df, lookup_df, key_counts_df, ["key"], "count"
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df.drop("count"), "key")
    )


def test_feature_index_is_not_skewed_by_stem_shared_by_all_pairs(spark):
    vocabulary_df = spark.range(500).selectExpr(
        "concat('home_w', id) AS feature", "int(id) AS feature_idx"
    )
    assert (
        index_features(vocabulary_df)
        .rows.groupBy("stem")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 1
    )


def test_top_per_group_limits_rows_before_shuffle(spark, plan_of):
    top_df = top_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS parity"),
        ["parity"],
        ["id"],
        3,
        "place",
    )
    assert re.search("WindowGroupLimit.*Partial", plan_of(top_df))


def test_positions_are_consecutive_across_partitions(spark, as_if_large):
    unsorted_df = spark.range(1000).selectExpr("id * 37 % 1000 AS value")
    numbered_df = with_position(unsorted_df, [F.desc("value")], "place", start=1)
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df) == [
        (value, 1000 - value) for value in range(1000)
    ]
