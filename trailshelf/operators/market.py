"""Category metrics across all stores: size, sellers, reach and confidence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailshelf.functions.utc import utc_month
from trailshelf.functions.vectors import vector_sum
from trailshelf.operators.ranking import top_per_group
from trailshelf.operators.stores import (
    with_category_scores,
    filter_confident_categories,
)
from trailshelf.operators.trails import CONFIDENCE_THRESHOLD, sum_columns
from trailshelf.sources.model_files import Model
from trailshelf.sources.scratch import materialize

# 2^14 HyperLogLog buckets have a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def category_summary(totals: DataFrame, model: Model) -> DataFrame:
    """Return the row, item and seller counts and the mean confidence for each class.

    ``totals`` is the output of ``compute_category_totals``.
    """
    sum_aggs = [
        *sum_columns("row_count", "no_items", "weighted_confidence"),
        vector_sum("expected_items", model.class_count).alias("expected_items"),
    ]
    class_totals = (
        with_category_scores(totals, model)
        .groupBy("class_idx", "store_id")
        .agg(
            *sum_aggs,
            F.expr(f"bool_or(probability > {CONFIDENCE_THRESHOLD}d) AS confident"),
        )
        .groupBy(F.expr("class_idx AS winner"))
        .agg(
            *sum_aggs,
            F.expr("count(*) AS stores"),
            F.expr("count_if(confident) AS confident_stores"),
        )
    )
    count_cols = ("row_count", "no_items", "stores", "confident_stores")
    return (
        class_totals.selectExpr(
            "*", "posexplode(expected_items) AS (class_idx, expected)"
        )
        .join(model.class_table(), "class_idx", "right")
        .groupBy("category_id", "category")
        .agg(
            *(
                F.expr(f"sum(if(winner = class_idx, {name}, 0)) AS {name}")
                for name in count_cols
            ),
            F.expr(
                "max(if(winner = class_idx, weighted_confidence / no_items, NULL)) AS probability"
            ),
            F.expr("coalesce(sum(expected), 0d) AS expected_items"),
        )
        .select(
            "category_id",
            "category",
            *count_cols[:3],
            "probability",
            "confident_stores",
            "expected_items",
        )
    )


def find_top_sellers(totals: DataFrame, model: Model, count: int = 10) -> DataFrame:
    """Return each category's top confident sellers by item count, given totals per ``store_id, class_idx``."""
    sellers = filter_confident_categories(totals, model).select(
        "category_id", "store_id", "no_items", "probability"
    )
    sellers = materialize(sellers, "sellers")
    market_totals = sellers.groupBy("category_id").agg(
        F.expr("sum(no_items) AS market_items")
    )
    top_sellers = top_per_group(
        sellers, ["category_id"], [F.desc("no_items"), "store_id"], count, "store_rank"
    )
    return top_sellers.join(market_totals, "category_id").selectExpr(
        "category_id",
        "store_rank",
        "store_id",
        "no_items",
        "probability",
        "no_items / market_items AS market_share",
    )


def category_cooccurrence(profiles: DataFrame) -> DataFrame:
    """Return the individual and joint seller counts and the lift for each category pair with a common seller.

    Stores with identical profiles are aggregated first. A profile's length is at most the model's
    class count, which bounds the number of pairs it generates.
    """
    profile_counts = materialize(
        profiles.groupBy("profile").agg(F.expr("count(*) AS stores")), "profiles"
    )
    total_sellers = profile_counts.selectExpr("sum(stores)").scalar()
    profile_categories = profile_counts.selectExpr(
        "*", "posexplode(profile) AS (position, category_a)"
    )
    seller_counts = profile_categories.groupBy("category_a").agg(
        F.expr("sum(stores) AS stores_a")
    )
    return (
        profile_categories.selectExpr(
            "*", "explode(slice(profile, position + 2, size(profile))) AS category_b"
        )
        .groupBy("category_a", "category_b")
        .agg(F.expr("sum(stores) AS stores_both"))
        .join(seller_counts, "category_a")
        .join(seller_counts.toDF("category_b", "stores_b"), "category_b")
        .select("category_a", "category_b", "stores_a", "stores_b", "stores_both")
        .withColumn("lift", total_sellers * F.expr("stores_both / stores_a / stores_b"))
    )


def threshold_sweep(
    totals: DataFrame, model: Model, step_percent: int = 5
) -> DataFrame:
    """Count the store categories, stores and items that exceed each confidence threshold below 100%."""
    passed_thresholds_sql = f"filter(sequence(0, 99, {step_percent}), percent -> probability > percent / 100d)"
    threshold_counts = (
        with_category_scores(totals, model)
        .selectExpr(
            "store_id",
            "no_items",
            f"explode({passed_thresholds_sql}) AS threshold_percent",
        )
        .groupBy("threshold_percent")
        .agg(
            F.expr("count(*) AS group_count"),
            F.expr("count(DISTINCT store_id) AS stores"),
            *sum_columns("no_items"),
        )
    )
    thresholds = totals.sparkSession.range(0, 100, step_percent, 1).selectExpr(
        "int(id) AS threshold_percent"
    )
    return thresholds.join(threshold_counts, "threshold_percent", "left").fillna(0)


def estimate_category_reach(scored_rows: DataFrame, model: Model) -> DataFrame:
    """Estimate distinct trail and store counts for each predicted class, per crawl month and overall (``all``).

    HyperLogLog sketches are built once per month, then merged for the overall estimates.
    """
    monthly_sketches = scored_rows.groupBy(
        "class_idx", utc_month("crawled_at").alias("month")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"hll_sketch_agg(bread_crumbs, {_SKETCH_BITS}) AS trails"),
        F.expr(f"hll_sketch_agg(store_id, {_SKETCH_BITS}) AS stores"),
    )
    estimates = (
        F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
        for name in ("trails", "stores")
    )
    return (
        monthly_sketches.selectExpr(
            "*",
            "explode(array_compact(array('all', date_format(month, 'yyyy-MM')))) AS period",
        )
        .groupBy(model.category_id(), "period")
        .agg(*sum_columns("row_count"), *estimates)
    )


def estimate_confidence_quantiles(
    scored_rows: DataFrame, model: Model, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate confidence quantiles for each predicted class."""
    quantiles = F.percentile_approx(
        "confidence", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        scored_rows.groupBy("class_idx")
        .agg(F.expr("count(*) AS row_count"), quantiles.alias("quantiles"))
        .selectExpr("*", "posexplode(quantiles) AS (position, confidence)")
        .withColumn("quantile_percent", F.get(F.lit(list(percents)), "position"))
        .select(model.category_id(), "quantile_percent", "row_count", "confidence")
    )
