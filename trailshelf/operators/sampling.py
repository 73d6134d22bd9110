"""Estimate store category mixes from a fixed-size sample of rows per store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailshelf.functions.vectors import weighted_mean
from trailshelf.operators.classifier import Classifier
from trailshelf.operators.ranking import top_per_group
from trailshelf.operators.spreading import repartition_texts
from trailshelf.operators.stores import STORE_KEYS
from trailshelf.operators.trails import TRAIL_COLUMN, sum_columns, filter_usable_rows

# Presample each store's rows in this many hash buckets so that no task receives all rows of a large store.
_PRESAMPLE_BUCKETS = 1_024


def sample_by_items(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` rows per store, with the number of items each represents as ``weight``.

    Uses priority sampling (Duffield, Lund and Thorup, 2007). A row's priority is its item count
    divided by a uniform draw. The highest-priority rows are selected, each weighted by the greater of
    its item count and the highest excluded priority. The error does not grow with skewed counts, and
    small stores are retained in full. Draws are hash-based, so they are deterministic; duplicate rows
    get evenly spaced draws.

    The result is partitioned by store, with partitions sized for scoring.
    """
    uniform_sql = "(shiftrightunsigned(xxhash64(store_id, bread_crumbs, no_items), 12) + 0.5d) / pow(2, 52)"
    candidates = (
        df.groupBy("store_id", TRAIL_COLUMN, "no_items")
        .agg(F.expr("count(*) AS copies"))
        .selectExpr(
            "*", f"explode(sequence(0, least(copies - 1, {sample_size}))) AS copy"
        )
        .selectExpr(
            "store_id",
            TRAIL_COLUMN,
            "no_items",
            f"no_items / ((copy + {uniform_sql}) / copies) AS priority",
        )
    )
    order_by = [F.desc("priority"), TRAIL_COLUMN]
    bucket_keys = [*STORE_KEYS, "heat"]
    bucketed = repartition_texts(
        candidates.withColumn(
            "heat", F.pmod(F.hash(TRAIL_COLUMN, "priority"), F.lit(_PRESAMPLE_BUCKETS))
        ),
        bucket_keys,
        "hash",
    )
    presampled = repartition_texts(
        top_per_group(bucketed, bucket_keys, order_by, sample_size + 1, "place").drop(
            "heat", "place"
        ),
        STORE_KEYS,
        "hash",
    )
    threshold_sql = (
        f"max(if(place > {sample_size}, priority, 0)) OVER (PARTITION BY store_id)"
    )
    return (
        top_per_group(presampled, STORE_KEYS, order_by, sample_size + 1, "place")
        .selectExpr(
            "store_id",
            TRAIL_COLUMN,
            "place",
            f"greatest(no_items, {threshold_sql}) AS weight",
        )
        .filter(f"place <= {sample_size}")
        .drop("place")
    )


def estimate_distribution_from_sample(
    df: DataFrame, classifier: Classifier, sample_size: int = 200
) -> DataFrame:
    """Estimate each store's category probabilities, including featureless trails. Only the sample is scored."""
    model = classifier.model
    usable_rows = filter_usable_rows(df)
    aggs = [F.expr("count(*) AS rows_used"), *sum_columns("weight")]
    estimates = (
        classifier.score_totals(
            sample_by_items(usable_rows, sample_size),
            TRAIL_COLUMN,
            STORE_KEYS,
            aggs,
            "prior",
            spread=None,
        )
        .groupBy("store_id")
        .agg(
            *sum_columns("rows_used"),
            weighted_mean("probabilities", model.class_count, "weight").alias("mix"),
        )
    )
    return (
        estimates.join(
            usable_rows.groupBy("store_id").agg(*sum_columns("no_items")).hint("merge"),
            "store_id",
        )
        .selectExpr("*", "posexplode_outer(mix) AS (class_idx, probability)")
        .select("store_id", model.category_id(), "no_items", "rows_used", "probability")
    )
