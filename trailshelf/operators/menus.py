"""Store menu analysis: menu trees, top trails per category, misfiled trails and off-profile products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailshelf.functions.text import TEXT_KEY, split_menu_levels
from trailshelf.operators.classifier import Classifier
from trailshelf.operators.features import aggregate_duplicate_texts
from trailshelf.operators.joins import salted_join
from trailshelf.operators.ranking import top_per_group
from trailshelf.operators.stores import NAMED_STORE_KEYS, STORE_KEYS
from trailshelf.operators.trails import (
    CONFIDENCE_THRESHOLD,
    TRAIL_COLUMN,
    build_row_aggregates,
    sum_columns,
    filter_usable_rows,
)
from trailshelf.sources.scratch import materialize


def get_top_category_trails(
    df: DataFrame, classifier: Classifier, count: int = 3
) -> DataFrame:
    """Return the top ``count`` trails by item count for each confident store category."""
    group_keys = [*NAMED_STORE_KEYS, "category_id"]
    trails = classifier.score_distinct(
        filter_usable_rows(df),
        TRAIL_COLUMN,
        NAMED_STORE_KEYS,
        sum_columns("no_items"),
        featureless="drop",
    )
    trails = trails.select(
        *NAMED_STORE_KEYS,
        classifier.model.category_id(),
        TRAIL_COLUMN,
        "no_items",
        "confidence",
    )
    trails = materialize(trails, "evidence")
    confident_categories = (
        trails.groupBy(*group_keys)
        .agg(
            F.expr("sum(no_items) AS group_items"),
            F.expr("sum(no_items * confidence) AS weighted"),
        )
        .filter(f"weighted / group_items > {CONFIDENCE_THRESHOLD}d")
    )
    return (
        top_per_group(
            trails, group_keys, [F.desc("no_items"), TRAIL_COLUMN], count, "trail_rank"
        )
        .join(confident_categories, group_keys)
        .selectExpr(
            *group_keys,
            "trail_rank",
            TRAIL_COLUMN,
            "no_items",
            "confidence",
            "no_items / group_items AS item_share",
        )
    )


def build_menu_tree(df: DataFrame, classifier: Classifier) -> DataFrame:
    """Return each store's menu nodes with the row count, item count and top category of each subtree."""
    trails = classifier.score_distinct(
        filter_usable_rows(df),
        TRAIL_COLUMN,
        STORE_KEYS,
        build_row_aggregates(),
        featureless="drop",
    )
    node_keys = ["store_id", "node_path", "depth"]
    return (
        trails.withColumn("levels", split_menu_levels(TRAIL_COLUMN))
        .selectExpr("*", "explode(sequence(1, size(levels))) AS depth")
        .selectExpr("*", "array_join(slice(levels, 1, depth), ' > ') AS node_path")
        .groupBy(*node_keys, "class_idx")
        .agg(*sum_columns("row_count", "no_items"))
        .groupBy(*node_keys)
        .agg(
            *sum_columns("row_count", "no_items"),
            classifier.model.category_id(
                F.expr("min(struct(-no_items, class_idx)).class_idx")
            ),
            F.expr("max(no_items) / sum(no_items) AS category_share"),
        )
    )


def misfiled_trails(df: DataFrame, classifier: Classifier) -> DataFrame:
    """Find trails whose leaf (last level) and parent path are confidently classified into different categories.

    A trail contains every feature of its parts, so a qualifying trail is never featureless and the
    full trail does not need to be scored.
    """
    aggs = [*sum_columns("no_items"), F.expr("count(DISTINCT store_id) AS stores")]
    multilevel_rows = filter_usable_rows(df).filter("contains(bread_crumbs, '>')")
    trails = aggregate_duplicate_texts(
        multilevel_rows, TRAIL_COLUMN, totals=aggs, spread="hash"
    )
    parts = (
        trails.selectExpr(
            *TEXT_KEY, TRAIL_COLUMN, "substring_index(bread_crumbs, '>', -1) AS leaf"
        )
        .selectExpr(
            "*", "left(bread_crumbs, length(bread_crumbs) - length(leaf) - 1) AS path"
        )
        .selectExpr(*TEXT_KEY, "posexplode(array(path, leaf)) AS (part_idx, part)")
    )
    prediction_aggs = [
        F.expr(
            f"max({source_col}) FILTER (WHERE part_idx = {index} AND density > 0) AS {part}_{suffix}"
        )
        for index, part in enumerate(("path", "leaf"))
        for source_col, suffix in (
            ("category_id", "category_id"),
            ("confidence", "probability"),
        )
    ]
    conflicts = (
        classifier.score_by_key(parts, "part", [*TEXT_KEY, "part_idx"], spread=None)
        .select("*", classifier.model.category_id())
        .groupBy(*TEXT_KEY)
        .agg(*prediction_aggs)
        .filter("path_category_id != leaf_category_id")
        .filter(f"least(path_probability, leaf_probability) > {CONFIDENCE_THRESHOLD}d")
    )
    return trails.join(conflicts.hint("merge"), list(TEXT_KEY)).select(
        TRAIL_COLUMN,
        "path_category_id",
        "path_probability",
        "leaf_category_id",
        "leaf_probability",
        "no_items",
        "stores",
    )


def off_profile_products(products: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find products confidently classified into a category outside their store's profile.

    ``products`` is the output of ``categorize`` with ``store_id`` among its keys.
    """
    confident_products = materialize(products, "products").filter(
        f"density > 0 AND probability > {CONFIDENCE_THRESHOLD}d"
    )
    return (
        salted_join(confident_products, profiles, STORE_KEYS)
        .filter("NOT array_contains(profile, category_id)")
        .select(*products.columns, F.expr("bigint(size(profile)) AS profile_size"))
    )
