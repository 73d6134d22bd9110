"""Cluster stores by category mix with k-means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailshelf.functions.vectors import argmax_with_tolerance, weighted_mean
from trailshelf.sources.scratch import materialize

# Round centroids so that floating-point summation order cannot change a store's assignment.
_CENTROID_DECIMALS = 12

Centroids = dict[int, list[float]]


def segment_stores(
    mixes: DataFrame,
    class_count: int,
    segment_count: int = 8,
    unsettled_share: float = 0.01,
    max_iterations: int = 200,
) -> DataFrame:
    """Return each ``store_id`` with its ``segment`` and ``squared_distance`` to the segment's centroid.

    Initialization is deterministic: the most common dominant categories each get a segment, and the
    remaining stores share the last one. Lloyd's algorithm can only improve on this assignment. It
    stops once at most an ``unsettled_share`` fraction of stores is closer to another segment's
    centroid. Each iteration is a single aggregation that returns one row per segment.
    """
    stores = materialize(
        mixes.select("store_id", "mix", argmax_with_tolerance("mix").alias("main")),
        "mixes",
    )
    top_categories = (
        stores.groupBy("main")
        .count()
        .orderBy(F.desc("count"), "main")
        .limit(segment_count - 1)
        .collect()
    )
    rank_sql = f"array_position(cast(array({', '.join(str(row.main) for row in top_categories)}) AS array<int>), main)"
    segment = F.expr(f"int(pmod({rank_sql} - 1, {segment_count}))")

    centroids, _ = _update_centroids(stores, segment, segment, class_count)
    for _ in range(max_iterations):
        nearest_segment = F.array_min(_compute_centroid_distances(centroids))["segment"]
        next_centroids, reassigned_share = _update_centroids(
            stores, segment, nearest_segment, class_count
        )
        if reassigned_share <= unsettled_share:
            break
        segment = nearest_segment
        centroids = next_centroids
    else:
        raise RuntimeError(
            f"The segments did not settle in {max_iterations} iterations"
        )
    return stores.select(
        "store_id",
        segment.alias("segment"),
        _compute_centroid_distances(centroids).alias("distances"),
    ).selectExpr(
        "store_id",
        "segment",
        "filter(distances, mean -> mean.segment = segment)[0].distance AS squared_distance",
    )


def _update_centroids(
    stores: DataFrame, old_segment: Column, new_segment: Column, class_count: int
) -> tuple[Centroids, float]:
    """Return the centroids under the ``new_segment`` assignment and the fraction of stores reassigned."""
    segment_stats = (
        stores.select(
            "mix", old_segment.alias("previous"), new_segment.alias("segment")
        )
        .groupBy("segment")
        .agg(
            weighted_mean("mix", class_count, "1").alias("mean"),
            F.expr("count(*) AS stores"),
            F.expr("count_if(segment != previous) AS moved"),
        )
        .collect()
    )
    centroids = {
        row.segment: [round(share, _CENTROID_DECIMALS) for share in row.mean]
        for row in segment_stats
    }
    return centroids, sum(row.moved for row in segment_stats) / max(
        sum(row.stores for row in segment_stats), 1
    )


def _compute_centroid_distances(centroids: Centroids) -> Column:
    """Return the squared distance from ``mix`` to each centroid as an array of ``distance, segment`` structs."""
    literals_sql = ", ".join(
        f"({segment}, array({', '.join(f'{x!r}d' for x in centroid)}))"
        for segment, centroid in centroids.items()
    )
    centroids_sql = f"cast(array({literals_sql}) AS array<struct<segment: int, mean: array<double>>>)"
    distance_sql = "aggregate(zip_with(mix, centre.mean, (a, b) -> a - b), 0d, (total, gap) -> total + gap * gap)"
    return F.expr(
        f"transform({centroids_sql}, centre -> struct({distance_sql} AS distance, centre.segment AS segment))"
    )
