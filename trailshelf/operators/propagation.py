"""Label propagation between stores and featureless trails, which the model cannot classify."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailshelf.functions.text import TEXT_KEY, with_text_key
from trailshelf.functions.vectors import (
    vector_divide,
    argmax_with_tolerance,
    vector_sum,
)
from trailshelf.operators.classifier import Classifier
from trailshelf.operators.joins import salted_join
from trailshelf.operators.spreading import repartition_and_aggregate
from trailshelf.operators.stores import STORE_KEYS
from trailshelf.operators.trails import (
    TRAIL_COLUMN,
    aggregate_and_score_trails,
    sum_columns,
    filter_usable_rows,
)
from trailshelf.sources.scratch import materialize, release


def propagate_to_unknown_trails(
    df: DataFrame, classifier: Classifier, iterations: int = 5
) -> DataFrame:
    """Infer a category for each featureless trail from the stores that list it.

    Two updates alternate: a trail's mix becomes the item-weighted mean of its stores' mixes, and a
    store's mix is recomputed from both its known and unknown trails. ``first_round`` is the first
    iteration in which a mix reached the trail; the results are null if none did. Rows are scored
    once, and the iterations traverse only the edges between stores and unknown trails.
    """
    aggs = [
        *sum_columns("no_items"),
        vector_sum("mix", classifier.model.class_count, weight="no_items").alias(
            "expected_items"
        ),
        F.expr("min(steps) AS steps"),
    ]

    def aggregate_mixes(mixes: DataFrame, *group_keys: str) -> DataFrame:
        totals = mixes.groupBy(*group_keys).agg(*aggs)
        return totals.select(
            *group_keys,
            "no_items",
            vector_divide("expected_items", "no_items").alias("mix"),
            "steps",
        )

    # Null out the keys of known trails so they aggregate to one row per store.
    listings = aggregate_and_score_trails(
        df, classifier, STORE_KEYS, featureless="keep"
    ).selectExpr(
        "store_id",
        *(f"if(density = 0, {key}, NULL) AS {key}" for key in TEXT_KEY),
        "no_items",
        "probabilities AS mix",
        "0 AS steps",
    )
    store_trails = materialize(
        aggregate_mixes(listings, "store_id", *TEXT_KEY), "holdings"
    )
    edges = store_trails.filter(f"{TEXT_KEY[0]} IS NOT NULL").drop("mix", "steps")
    known_mixes = store_trails.filter(f"{TEXT_KEY[0]} IS NULL").drop(*TEXT_KEY)

    def propagate_to_trails(store_mixes: DataFrame) -> DataFrame:
        messages = store_mixes.selectExpr("store_id", "mix", "steps + 1 AS steps")
        return materialize(
            aggregate_mixes(salted_join(edges, messages, STORE_KEYS), *TEXT_KEY).drop(
                "no_items"
            ),
            "trail-mixes",
        )

    def propagate_to_stores(trail_mixes: DataFrame) -> DataFrame:
        return aggregate_mixes(
            known_mixes.unionByName(
                salted_join(edges, trail_mixes, TEXT_KEY).drop(*TEXT_KEY)
            ),
            "store_id",
        )

    trail_mixes = propagate_to_trails(known_mixes)
    for _ in range(iterations - 1):
        previous, trail_mixes = trail_mixes, propagate_to_trails(
            propagate_to_stores(trail_mixes)
        )
        release(previous)

    return (
        repartition_and_aggregate(
            with_text_key(filter_usable_rows(df), TRAIL_COLUMN),
            TEXT_KEY,
            [F.first(TRAIL_COLUMN).alias(TRAIL_COLUMN)],
            "hash",
        )
        .join(edges.select(*TEXT_KEY).distinct(), list(TEXT_KEY), "left_semi")
        .join(
            trail_mixes.withColumn("class_idx", argmax_with_tolerance("mix")),
            list(TEXT_KEY),
            "left",
        )
        .select(
            TRAIL_COLUMN,
            classifier.model.category_id(),
            F.expr("mix[class_idx] AS probability"),
            "steps",
        )
        .withColumnRenamed("steps", "first_round")
    )
