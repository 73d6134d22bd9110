"""Map every store's breadcrumb trails to a reference store's menu so that assortments can be compared.

The reference store's trails are the candidates (``shelf`` columns), and all others are the queries.
Within each class, both sides are hashed into buckets of bounded size, and every query bucket is
cogrouped with every candidate bucket to form a *tile*. A tile takes only vectors and emits only each
query's best match, so the compared pairs, which far outnumber both, are never shuffled or materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from trailshelf.functions.text import TEXT_KEY
from trailshelf.functions.vectors import TIE_TOLERANCE
from trailshelf.operators.classifier import Classifier
from trailshelf.operators.features import aggregate_duplicate_texts
from trailshelf.operators.joins import join_lookup, prepare_lookup_table, salted_join
from trailshelf.operators.shelf_search import match_tile
from trailshelf.operators.stores import STORE_KEYS
from trailshelf.operators.trails import TRAIL_COLUMN, sum_columns, filter_usable_rows
from trailshelf.sources.scratch import materialize, release

# Approximate maximum number of distinct query (seeker) and candidate (shelf) vectors per tile.
SEEKERS_PER_TILE = 100_000
SHELVES_PER_TILE = 200_000


def align_menus(
    df: DataFrame,
    classifier: Classifier,
    min_similarity: float = 0.5,
    tolerance: float = 0.02,
) -> DataFrame:
    """Return ``store_id, bread_crumbs, no_items, category_id, matched_trail, similarity`` per store and retained trail.

    The reference store has the most distinct retained trails, with ties broken by smallest id, and is
    excluded from the output. A match has the same predicted class and a cosine similarity above
    ``min_similarity`` and within ``tolerance`` of the best. It is null only if no reference trail qualifies.
    """
    usable = materialize(
        aggregate_duplicate_texts(
            filter_usable_rows(df), TRAIL_COLUMN, STORE_KEYS, sum_columns("no_items")
        ),
        "listings",
    )
    trails = materialize(_build_trail_vectors(usable, classifier), "trail-vectors")
    listings = materialize(
        salted_join(usable, trails.drop("vector"), TEXT_KEY).drop(*TEXT_KEY),
        "kept-listings",
    )
    reference_store = (
        listings.groupBy("store_id")
        .count()
        .orderBy(F.desc("count"), "store_id")
        .first()
    )
    is_reference = F.col("store_id") == (reference_store and reference_store.store_id)

    vectors = trails.select("shape", "class_idx", "vector").dropDuplicates(["shape"])
    reference_trails = (
        listings.filter(is_reference)
        .groupBy("shape")
        .agg(F.min(TRAIL_COLUMN).alias("matched_trail"))
    )
    vectors = materialize(
        vectors.join(reference_trails, "shape", "left"), "distinct-vectors"
    )
    release(usable, trails)
    candidates = vectors.filter("matched_trail IS NOT NULL").withColumnRenamed(
        "shape", "shelf"
    )
    matches = _find_best_matches(
        vectors.filter("matched_trail IS NULL").drop("matched_trail"),
        candidates,
        min_similarity,
        tolerance,
    )
    matches = join_lookup(
        matches, candidates.select("shelf", "matched_trail"), ["shelf"]
    ).drop("shelf")
    matches = matches.unionByName(
        candidates.selectExpr("shelf AS shape", "1d AS similarity", "matched_trail")
    )
    return salted_join(
        listings.filter(~is_reference), matches, ["shape"], "left"
    ).select(
        "store_id",
        TRAIL_COLUMN,
        "no_items",
        classifier.model.category_id(),
        "matched_trail",
        "similarity",
    )


def _build_trail_vectors(listings: DataFrame, classifier: Classifier) -> DataFrame:
    """Return ``TEXT_KEY, class_idx``, the unit ``vector`` as a map, and its hash ``shape`` for each retained trail."""
    trails = aggregate_duplicate_texts(listings, TRAIL_COLUMN, spread="hash")
    predictions = classifier.score_by_key(
        trails, TRAIL_COLUMN, TEXT_KEY, "drop", spread=None
    ).select(*TEXT_KEY, "class_idx")
    return (
        classifier.term_frequencies(trails, TRAIL_COLUMN, TEXT_KEY, spread=None)
        .groupBy(*TEXT_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(feature_idx, occurrences))) AS counts"
            ),
            F.expr("sqrt(sum(double(occurrences) * occurrences)) AS length"),
        )
        .selectExpr(
            *TEXT_KEY,
            "md5(string(counts)) AS shape",
            "transform_values(map_from_entries(counts), (feature, times) -> times / length) AS vector",
        )
        .join(predictions.hint("merge"), list(TEXT_KEY))
    )


def _find_best_matches(
    queries: DataFrame, candidates: DataFrame, min_similarity: float, tolerance: float
) -> DataFrame:
    """Return ``shape, shelf, similarity`` for each query vector that has a match."""
    query_buckets = queries.groupBy("class_idx").agg(
        F.expr(f"ceil(count(*) / {SEEKERS_PER_TILE}) AS shape_parts")
    )
    candidate_buckets = candidates.groupBy("class_idx").agg(
        F.expr(f"ceil(count(*) / {SHELVES_PER_TILE}) AS shelf_parts")
    )
    bucket_counts = prepare_lookup_table(
        query_buckets.join(candidate_buckets, "class_idx"), "tiles"
    )

    def group_by_tile(
        vectors: DataFrame, id_col: str, other_id_col: str
    ) -> GroupedData:
        bucketed = vectors.join(bucket_counts, "class_idx").selectExpr(
            "class_idx AS tile_class",
            f"pmod(xxhash64({id_col}), {id_col}_parts) AS {id_col}_part",
            f"explode(sequence(0L, {other_id_col}_parts - 1)) AS {other_id_col}_part",
            id_col,
            "map_keys(vector) AS features",
            "map_values(vector) AS weights",
        )
        return bucketed.groupBy("tile_class", "shape_part", "shelf_part")

    threshold = min_similarity + TIE_TOLERANCE
    tiles = group_by_tile(queries, "shape", "shelf").cogroup(
        group_by_tile(candidates, "shelf", "shape")
    )
    matches = tiles.applyInArrow(
        lambda left, right: match_tile(left, right, threshold, tolerance),
        "shape string, shelf string, similarity double",
    )
    return (
        matches.groupBy("shape")
        .agg(F.expr("max(struct(similarity, shelf)) AS best"))
        .select("shape", "best.*")
    )
