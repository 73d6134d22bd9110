"""Discover named subcategories by clustering the trails within each category.

Each trail is a unit vector over its category's *terms*: stems that occur mainly in that category and
in more than one store, excluding those that are mostly menu headings, which describe the whole category.
Each frequent, independent term seeds a cluster, so the number of clusters depends on the data. Spherical
k-means (Dhillon and Modha, 2001) refines them until convergence, processing all categories in the same joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailshelf.functions.text import TEXT_KEY, with_text_key
from trailshelf.operators.classifier import Classifier
from trailshelf.operators.joins import (
    Lookup,
    join_lookup,
    prepare_lookup_table,
    materialize_lookup,
    salted_join,
)
from trailshelf.operators.lexicon import Lexicon
from trailshelf.operators.ranking import top_per_group
from trailshelf.operators.trails import (
    CONFIDENCE_THRESHOLD,
    TRAIL_COLUMN,
    drop_empty_text,
    sum_columns,
    filter_usable_rows,
)
from trailshelf.sources.scratch import materialize, release

REMAINDER_NAME = "(other)"

_TRAIL_KEYS = (*TEXT_KEY, "class_idx")
_STORE_RANGE = ("first_store", "last_store")
_TERM_KEYS = ["class_idx", "stem"]
_CLUSTER_KEYS = ["class_idx", "seed"]
_REMAINDER_ID = 0
_LEVEL_SEPARATORS = "[>/|»]"


@dataclass(frozen=True)
class DiscoverySettings:
    """Parameters for term selection and clustering."""

    # Minimum trail count for a term, and minimum share of its stem's trails across all categories.
    min_trails: int = 3
    min_home_share: float = 0.5
    # A stem is too generic if it is a heading in more than max_heading_share of its own trails, or appears in
    # more than max_category_share of the category's trails.
    max_heading_share: float = 0.4
    max_category_share: float = 0.5
    # A term seeds a cluster if it has the highest document frequency in at least this share of the category's trails.
    min_seed_share: float = 0.02
    # Convergence tolerance: stop when an iteration raises total cohesion by no more than this fraction.
    settled_gain: float = 0.001
    name_length: int = 3


class ClusterModel(NamedTuple):
    """Fitted clustering model: a lexicon with one stem per word, per-category terms, and cluster centroids."""

    lexicon: Lexicon
    terms: DataFrame
    centres: Lookup

    def assign(self, trails: DataFrame) -> DataFrame:
        """Return the nearest cluster's id (``seed``) and ``similarity`` for trails that share a term with a centroid."""
        return _assign_clusters(
            _build_term_vectors(_stems_by_level(trails, self.lexicon), self.terms),
            self.centres.hinted(),
        )


def discover_subcategories(
    df: DataFrame,
    classifier: Classifier,
    settings: DiscoverySettings = DiscoverySettings(),
) -> DataFrame:
    """Return one row per cluster of high-confidence trails, ranked by item count within its category.

    ``name`` lists the cluster's top terms and ``example_trail`` is the trail closest to its centroid.
    ``cohesion`` is the mean cosine similarity between its trails and its centroid. Trails that share no
    term with any cluster, such as heading-only trails, go into a final row named ``REMAINDER_NAME``
    with null cohesion, so ``item_share`` sums to 1 for each category.
    """
    usable_rows = filter_usable_rows(df)
    trails = _select_confident_trails(usable_rows, classifier)
    cluster_model = _fit_clusters(trails, classifier.lexicon, settings)
    assignments = trails.join(
        cluster_model.assign(trails), list(_TRAIL_KEYS), "left"
    ).fillna({"seed": _REMAINDER_ID})
    assignments = materialize(assignments, "members")

    cluster_stores = salted_join(
        with_text_key(usable_rows, TRAIL_COLUMN).select("store_id", *TEXT_KEY),
        assignments,
        TEXT_KEY,
    )
    cluster_stores = cluster_stores.groupBy(*_CLUSTER_KEYS).agg(
        F.expr("count(DISTINCT store_id) AS stores")
    )
    rank_window = (
        f"PARTITION BY class_idx ORDER BY seed = {_REMAINDER_ID}, no_items DESC, seed"
    )
    return (
        assignments.groupBy(*_CLUSTER_KEYS)
        .agg(
            F.expr("count(*) AS trails"),
            *sum_columns("no_items"),
            F.expr("avg(similarity) AS cohesion"),
            F.expr(
                "min(struct(-similarity, length(bread_crumbs), bread_crumbs)).bread_crumbs AS example_trail"
            ),
        )
        .join(
            _names(cluster_model.centres.rows, settings.name_length),
            _CLUSTER_KEYS,
            "left",
        )
        .join(cluster_stores, _CLUSTER_KEYS)
        .select(
            classifier.model.category_id(),
            classifier.model.category(),
            F.expr(f"row_number() OVER ({rank_window}) AS subcategory_rank"),
            F.coalesce("name", F.lit(REMAINDER_NAME)).alias("name"),
            "trails",
            "stores",
            "no_items",
            F.expr(
                "no_items / sum(no_items) OVER (PARTITION BY class_idx) AS item_share"
            ),
            "cohesion",
            "example_trail",
        )
    )


def subcategory_agreement(
    df: DataFrame,
    listings: DataFrame,
    classifier: Classifier,
    settings: DiscoverySettings = DiscoverySettings(),
) -> DataFrame:
    """Measure, per category, how consistently clusters fitted on ``df`` group each product's ``listings``.

    Clustering does not use products, so they provide an independent check. ``products`` counts those with
    at least two distinct trails in the category's named clusters. ``agreement`` is the mean probability that
    two of a product's trails share a cluster, and ``chance_agreement`` is that probability for any two trails.
    ``kappa`` is 0 for chance-level agreement and 1 for perfect agreement.
    """
    cluster_model = _fit_clusters(
        _select_confident_trails(filter_usable_rows(df), classifier),
        classifier.lexicon,
        settings,
    )
    valid_listings = drop_empty_text(
        listings.filter("product_id IS NOT NULL")
    ).withColumn("no_items", F.lit(1))
    assignments = cluster_model.assign(
        _select_confident_trails(valid_listings, classifier)
    )
    product_trails = (
        with_text_key(valid_listings, TRAIL_COLUMN)
        .select("product_id", *TEXT_KEY)
        .distinct()
    )
    counts = (
        salted_join(product_trails, assignments, TEXT_KEY)
        .groupBy("product_id", *_CLUSTER_KEYS)
        .count()
    )
    counts = materialize(counts, "filings")

    def compute_pairwise_agreement(
        cluster_counts: DataFrame, *group_cols: str
    ) -> DataFrame:
        agreement_sql = "try_divide(sum(count * (count - 1d)), sum(count) * (sum(count) - 1d)) AS same"
        return (
            cluster_counts.groupBy(*group_cols)
            .agg(F.expr(agreement_sql))
            .filter("same IS NOT NULL")
        )

    return (
        compute_pairwise_agreement(counts, "class_idx", "product_id")
        .groupBy("class_idx")
        .agg(F.expr("count(*) AS products"), F.expr("avg(same) AS agreement"))
        .join(
            compute_pairwise_agreement(
                counts.groupBy(*_CLUSTER_KEYS).agg(*sum_columns("count")), "class_idx"
            ),
            "class_idx",
        )
        .select(
            classifier.model.category_id(),
            classifier.model.category(),
            "products",
            "agreement",
            F.expr("same AS chance_agreement"),
            F.expr("try_divide(agreement - same, 1 - same) AS kappa"),
        )
    )


def _select_confident_trails(df: DataFrame, classifier: Classifier) -> DataFrame:
    """Return the distinct high-confidence trails with their item counts and min and max store ids."""
    agg_exprs = [
        *sum_columns("no_items"),
        F.expr("min(store_id) AS first_store"),
        F.expr("max(store_id) AS last_store"),
    ]
    trails = classifier.score_distinct(
        df, TRAIL_COLUMN, totals=agg_exprs, featureless="drop"
    )
    trails = trails.filter(f"confidence > {CONFIDENCE_THRESHOLD}d").select(
        *_TRAIL_KEYS, *_STORE_RANGE, TRAIL_COLUMN, "no_items"
    )
    return materialize(trails, "confident-trails")


def _keep_most_frequent_stems(trails: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Return a lexicon with only each word's most frequent lemma, so ``dishes`` maps to the single term ``dish``."""
    lemma_counts = (
        lexicon.stems(trails, TRAIL_COLUMN, []).groupBy(F.expr("stem AS lemma")).count()
    )
    top_lemma = F.expr("min(struct(-count, length(lemma), lemma)).lemma AS lemma")
    return Lexicon(
        prepare_lookup_table(
            lexicon.forms.join(lemma_counts, "lemma").groupBy("form").agg(top_lemma),
            "preferred-forms",
        )
    )


def _stems_by_level(trails: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each trail's distinct stems with the first menu ``level`` at which they appear."""
    keys = [*_TRAIL_KEYS, *_STORE_RANGE]
    levels = trails.select(
        *keys,
        F.posexplode(F.split(TRAIL_COLUMN, _LEVEL_SEPARATORS)).alias("level", "label"),
    )
    stems = lexicon.stems(levels, "label", [*keys, "level"])
    return (
        stems.filter("stem IS NOT NULL")
        .groupBy(*keys, "stem")
        .agg(F.expr("min(level) AS level"))
    )


def _compute_term_weights(
    stems: DataFrame, category_counts: DataFrame, settings: DiscoverySettings
) -> DataFrame:
    """Select each category's terms and weight them by inverse document frequency.

    Returns ``class_idx, stem, trails, category_trails, weight``. A trail's heading is its first level
    with a category-specific stem, provided a later level also has one.
    """
    category_stems = (
        stems.groupBy(*_TERM_KEYS)
        .agg(
            F.expr("count(*) AS trails"),
            F.expr("min(first_store) < max(last_store) AS is_shared"),
        )
        .selectExpr("*", "trails / sum(trails) OVER (PARTITION BY stem) AS home_share")
        .filter(
            f"is_shared AND trails >= {settings.min_trails} AND home_share >= {settings.min_home_share}d"
        )
    )
    first_level, last_level = (
        f"{agg_func}(level) OVER (PARTITION BY {', '.join(TEXT_KEY)})"
        for agg_func in ("min", "max")
    )
    terms = (
        join_lookup(stems, category_stems.select(_TERM_KEYS), _TERM_KEYS)
        .withColumn(
            "is_heading",
            F.expr(f"if({first_level} < {last_level}, level = {first_level}, NULL)"),
        )
        .groupBy(*_TERM_KEYS)
        .agg(
            F.expr("count(*) AS trails"),
            F.expr("coalesce(avg(int(is_heading)), 0) AS heading_share"),
        )
        .filter(f"heading_share <= {settings.max_heading_share}d")
        .join(category_counts, "class_idx")
        .filter(f"trails <= {settings.max_category_share}d * category_trails")
        .selectExpr(
            *_TERM_KEYS,
            "trails",
            "category_trails",
            "ln(1 + category_trails / trails) AS weight",
        )
    )
    return prepare_lookup_table(terms, "terms")


def _build_term_vectors(stems: DataFrame, terms: DataFrame) -> DataFrame:
    return _l2_normalize(stems.join(terms, _TERM_KEYS), TEXT_KEY).select(
        *_TRAIL_KEYS, "stem", "weight"
    )


def _fit_clusters(
    trails: DataFrame, lexicon: Lexicon, settings: DiscoverySettings
) -> ClusterModel:
    """Run spherical k-means until convergence.

    Total cohesion is the sum of the centroids' L2 norms before normalization. It is bounded and
    non-decreasing, so the loop terminates.
    """
    lexicon = _keep_most_frequent_stems(trails, lexicon)
    stems = materialize(_stems_by_level(trails, lexicon), "trail-stems")
    terms = _compute_term_weights(
        stems,
        trails.groupBy("class_idx").agg(F.expr("count(*) AS category_trails")),
        settings,
    )
    vectors = materialize(_build_term_vectors(stems, terms), "trail-vectors")
    centroids = materialize_lookup(_init_centroids(vectors, terms, settings), "seeds")
    cohesion = 0.0
    # Repartition by trail once, so assigning and joining clusters needs no further shuffle.
    partitioned_vectors = vectors.repartition(*_TRAIL_KEYS)
    while True:
        assignments = partitioned_vectors.join(
            _assign_clusters(partitioned_vectors, centroids.hinted()).hint("merge"),
            list(_TRAIL_KEYS),
        )
        new_centroids = materialize_lookup(
            _l2_normalize(
                assignments.groupBy(*_CLUSTER_KEYS, "stem").agg(*sum_columns("weight")),
                _CLUSTER_KEYS,
            ),
            "centres",
        )
        release(centroids.rows)
        centroids, prev_cohesion = new_centroids, cohesion
        (cohesion,) = centroids.rows.selectExpr(
            "coalesce(sum(weight * weight * length), 0)"
        ).first()
        if cohesion <= prev_cohesion * (1 + settings.settled_gain):
            release(stems, vectors)
            return ClusterModel(lexicon, terms, centroids)


def _names(centroids: DataFrame, num_terms: int) -> DataFrame:
    top_terms = top_per_group(
        centroids,
        _CLUSTER_KEYS,
        [F.expr("-rint(weight * 1e9)"), "stem"],
        num_terms,
        "place",
    )
    name_sql = (
        "array_join(sort_array(collect_list(struct(place, stem))).stem, ', ') AS name"
    )
    return top_terms.groupBy(*_CLUSTER_KEYS).agg(F.expr(name_sql))


def _l2_normalize(entries: DataFrame, vector_keys: Sequence[str]) -> DataFrame:
    """Divide each ``weight`` by its vector's L2 norm, keeping the original norm in ``length``."""
    norm = F.expr(
        f"sqrt(sum(weight * weight) OVER (PARTITION BY {', '.join(vector_keys)}))"
    )
    return entries.withColumn("length", norm).withColumn(
        "weight", F.expr("weight / length")
    )


def _init_centroids(
    vectors: DataFrame, terms: DataFrame, settings: DiscoverySettings
) -> DataFrame:
    """Initialize a single-term centroid for each seed term.

    A seed term has the highest document frequency in enough trails, and in at least half of those containing it.
    A term that mostly co-occurs with a more frequent one joins that term's cluster instead of seeding its own.
    """
    return (
        vectors.join(terms.drop("weight"), _TERM_KEYS)
        .groupBy(*_TRAIL_KEYS, "category_trails")
        .agg(F.expr("max(struct(trails, stem)) AS broadest"))
        .groupBy("class_idx", "category_trails", "broadest")
        .count()
        .filter(f"2 * count >= broadest.trails AND count >= {settings.min_trails}")
        .filter(f"count >= {settings.min_seed_share}d * category_trails")
        .withColumn(
            "seed",
            F.expr(
                "row_number() OVER (PARTITION BY class_idx ORDER BY count DESC, broadest)"
            ),
        )
        .selectExpr(*_CLUSTER_KEYS, "broadest.stem", "1d AS weight")
    )


def _assign_clusters(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each trail to its nearest centroid, rounding ``similarity`` so summation order has no effect."""
    return (
        vectors.join(centroids.withColumnRenamed("weight", "centre_weight"), _TERM_KEYS)
        .groupBy(*_TRAIL_KEYS, "seed")
        .agg(F.expr("rint(sum(weight * centre_weight) * 1e9) / 1e9 AS similarity"))
        .groupBy(*_TRAIL_KEYS)
        .agg(
            F.expr("min(struct(-similarity, seed)).seed AS seed"),
            F.expr("max(similarity) AS similarity"),
        )
    )
