"""Re-estimate each store's category mix by expectation-maximisation (Saerens, Latinne and Decaestecker, 2002).

The model scores every trail with the same class prior, regardless of store. Each EM iteration
reweights a trail's probabilities by the ratio of its store's mix to the global mix; the weighted
mean of these posteriors becomes the store's next mix.

Stores are independent, so their trails are packed into chunks of bounded size. A store that fits
in one chunk runs all iterations in a single task. Larger stores run one iteration at a time,
aggregating the partial sums of their chunks after each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailshelf.functions.text import TEXT_KEY
from trailshelf.functions.vectors import as_shares, vector_literal, vector_sum
from trailshelf.operators.classifier import Classifier
from trailshelf.operators.joins import prepare_lookup_table
from trailshelf.operators.spreading import repartition_texts
from trailshelf.operators.stores import STORE_KEYS
from trailshelf.operators.trails import aggregate_and_score_trails
from trailshelf.sources.scratch import materialize


def reestimate_mixes(
    df: DataFrame,
    classifier: Classifier,
    iterations: int = 10,
    trails_per_chunk: int = 20_000,
) -> DataFrame:
    """Return the original ``probability`` and the EM ``adjusted_probability`` for each store and class."""
    class_count = classifier.model.class_count
    listings = aggregate_and_score_trails(df, classifier, STORE_KEYS).select(
        "store_id", TEXT_KEY[0], "no_items", "probabilities"
    )
    listings = materialize(listings, "listings")
    stores = listings.groupBy("store_id").agg(
        vector_sum("probabilities", class_count, weight="no_items").alias("plain"),
        F.expr(f"ceil(count(*) / {trails_per_chunk}) AS chunks"),
    )
    stores = materialize(stores, "stores")
    global_totals = [
        items or 0.0
        for items in stores.select(vector_sum("plain", class_count)).first()[0]
    ]
    large_stores = prepare_lookup_table(
        stores.filter("chunks > 1").drop("plain"), "large-stores"
    )

    small_store_chunks = _pack_listings(
        listings.join(large_stores, "store_id", "left_anti"), "store_id"
    )
    adjusted = small_store_chunks.withColumn(
        "mix", vector_literal(global_totals)
    ).select("store_id", _iterate_expected_items(global_totals, iterations))

    if not large_stores.isEmpty():
        large_store_listings = listings.join(large_stores, "store_id").withColumn(
            "chunk", F.expr(f"pmod({TEXT_KEY[0]}, chunks)")
        )
        chunks = materialize(
            _pack_listings(large_store_listings, "store_id", "chunk"), "chunks"
        )
        mixes = large_stores.select(
            "store_id", vector_literal(global_totals).alias("mix")
        )
        for _ in range(iterations):
            partial_sums = chunks.join(mixes, "store_id").select(
                "store_id", _iterate_expected_items(global_totals, 1)
            )
            mixes = prepare_lookup_table(
                partial_sums.groupBy("store_id").agg(
                    vector_sum("mix", class_count).alias("mix")
                ),
                "mixes",
            )
        adjusted = adjusted.union(mixes)

    return (
        stores.join(adjusted, "store_id")
        .select(
            "store_id",
            as_shares("plain").alias("probability"),
            as_shares("mix").alias("adjusted_probability"),
        )
        .selectExpr(
            "*",
            "posexplode_outer(arrays_zip(probability, adjusted_probability)) AS (class_idx, shares)",
        )
        .select("store_id", classifier.model.category_id(), "shares.*")
    )


def _pack_listings(listings: DataFrame, *chunk_keys: str) -> DataFrame:
    """Collect each chunk's ``listings`` into one row.

    Collecting does not reduce data volume, so the partition count is based on input size.
    """
    listings_agg = F.expr("collect_list(struct(no_items, probabilities)) AS listings")
    return (
        repartition_texts(listings, chunk_keys, "hash")
        .groupBy(*chunk_keys)
        .agg(listings_agg)
    )


def _iterate_expected_items(global_totals: list[float], count: int) -> Column:
    """Return a chunk's expected items per class after ``count`` EM iterations.

    Iteration starts from the ``mix`` column, which does not need to be normalized.
    """
    divisor = np.array([items or np.inf for items in global_totals])

    @F.arrow_udf("array<double>")
    def run_em(listings: pa.Array, mixes: pa.Array) -> pa.Array:
        chunk_sizes = listings.value_lengths().to_numpy()
        no_items, probabilities = listings.flatten().flatten()
        likelihoods = (
            probabilities.flatten().to_numpy().reshape(-1, len(divisor)) / divisor
        )
        mix = mixes.flatten().to_numpy().reshape(-1, len(divisor))
        for _ in range(count):
            posterior = likelihoods * np.repeat(mix, chunk_sizes, axis=0)
            posterior *= (no_items.to_numpy() / posterior.sum(axis=1))[:, None]
            mix = np.add.reduceat(posterior, np.cumsum(chunk_sizes) - chunk_sizes)
        return pa.ListArray.from_arrays(
            np.arange(0, mix.size + 1, len(divisor)), mix.ravel()
        )

    return run_em("listings", "mix").alias("mix")
