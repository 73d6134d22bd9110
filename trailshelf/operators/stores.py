"""Store-level aggregations of scored trails.

A store is summarised in two ways. Its *mix* distributes each item across all classes by probability.
Its *categories* assign each item to its trail's predicted class and record the confidence.

``scored_df`` is the output of ``score_usable_rows`` or ``aggregate_and_score_trails``. All totals
are additive, so they support partial aggregation before the shuffle and incremental updates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailshelf.functions.utc import utc_month
from trailshelf.functions.vectors import (
    vector_divide,
    argmax_with_tolerance,
    vector_sum,
)
from trailshelf.operators.classifier import Classifier
from trailshelf.operators.trails import (
    CONFIDENCE_THRESHOLD,
    IS_COMPLETE,
    TRAIL_COLUMN,
    score_usable_rows,
    aggregate_and_score_trails,
    build_row_aggregates,
    sum_columns,
    filter_usable_rows,
)
from trailshelf.sources.model_files import Model
from trailshelf.sources.scratch import materialize

STORE_KEYS = ("store_id",)
NAMED_STORE_KEYS = ("store_id", "store_name")


def store_totals(
    scored_df: DataFrame, model: Model, group_keys: Sequence[str] = STORE_KEYS
) -> DataFrame:
    """Aggregate ``row_count``, ``no_items`` and the item-weighted scores per group.

    The weighted sums are ``expected_items`` (an array indexed by class), ``weighted_confidence``
    and ``weighted_density``.
    """
    return scored_df.groupBy(*group_keys).agg(
        *sum_columns("row_count", "no_items"),
        vector_sum("probabilities", model.class_count, weight="no_items").alias(
            "expected_items"
        ),
        F.expr("sum(no_items * confidence) AS weighted_confidence"),
        F.expr("sum(no_items * density) AS weighted_density"),
    )


def with_mix(totals_df: DataFrame) -> DataFrame:
    """Add ``mix``, each class's share of the expected items."""
    return totals_df.withColumn("mix", vector_divide("expected_items", "no_items"))


def compute_store_mixes(trails_df: DataFrame, classifier: Classifier) -> DataFrame:
    """Compute the totals and ``mix`` of every store with at least one classifiable row."""
    return with_mix(
        store_totals(
            aggregate_and_score_trails(trails_df, classifier, STORE_KEYS),
            classifier.model,
        )
    )


def store_distribution(
    totals_df: DataFrame, model: Model, carry: Sequence[str] = ()
) -> DataFrame:
    """Explode store totals to long format: ``store_id, category_id, no_items, expected_items, probability``."""
    per_class = F.expr(
        "posexplode_outer(expected_items) AS (class_idx, expected_items)"
    )
    probability = F.expr("expected_items / no_items AS probability")
    return totals_df.select("store_id", "no_items", *carry, per_class).select(
        "store_id",
        model.category_id(),
        "no_items",
        "expected_items",
        probability,
        *carry,
    )


def compute_distribution_with_prior(
    trails_df: DataFrame, classifier: Classifier
) -> DataFrame:
    """Compute each store's probabilities and mean density, using the prior for featureless trails."""
    totals_df = store_totals(
        aggregate_and_score_trails(
            trails_df, classifier, STORE_KEYS, featureless="prior"
        ),
        classifier.model,
    )
    totals_df = totals_df.selectExpr("*", "weighted_density / no_items AS sparsity")
    return store_distribution(totals_df, classifier.model, carry=["sparsity"]).drop(
        "expected_items"
    )


def store_probabilities(named_totals_df: DataFrame, model: Model) -> DataFrame:
    """Pivot to one row per store, with its minimum ``store_name`` and a ``p_<category id>`` column per class."""
    probability_columns = (
        F.expr(
            f"sum(expected_items[{index}]) / sum(no_items) AS `p_{category.category_id}`"
        )
        for index, category in enumerate(model.classes)
    )
    return named_totals_df.groupBy("store_id").agg(
        F.expr("min(store_name) AS store_name"),
        *sum_columns("no_items"),
        *probability_columns,
    )


def compute_category_totals(
    trails_df: DataFrame,
    classifier: Classifier,
    group_keys: Sequence[str] = NAMED_STORE_KEYS,
) -> DataFrame:
    """Apply ``store_totals`` to the classifiable rows, grouped by ``group_keys`` and predicted class."""
    return store_totals(
        aggregate_and_score_trails(trails_df, classifier, group_keys),
        classifier.model,
        [*group_keys, "class_idx"],
    )


def with_category_scores(totals_df: DataFrame, model: Model) -> DataFrame:
    """Add each group's category and its item-weighted mean ``probability`` and ``sparsity``."""
    return totals_df.select(
        "*",
        model.category_id(),
        model.category(),
        F.expr("weighted_confidence / no_items AS probability"),
        F.expr("weighted_density / no_items AS sparsity"),
    )


def filter_confident_categories(
    totals_df: DataFrame, model: Model, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Add category scores and keep the groups whose mean confidence is strictly above ``threshold``.

    The filter is on confidence rather than item share, so a category can qualify with a single item.
    """
    return with_category_scores(totals_df, model).filter(f"probability > {threshold}d")


def get_store_categories(
    totals_df: DataFrame, model: Model, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return the high-confidence categories for each store id and name."""
    confident_df = filter_confident_categories(totals_df, model, threshold)
    return confident_df.select(
        *NAMED_STORE_KEYS, "category_id", "category", "probability", "sparsity"
    )


def sort_by_store(categories_df: DataFrame) -> DataFrame:
    """Sort store categories by store, then by category id for a deterministic order."""
    return categories_df.orderBy(*NAMED_STORE_KEYS, "category_id")


def build_store_profiles(trails_df: DataFrame, classifier: Classifier) -> DataFrame:
    """Build a ``profile`` per ``store_id``: its sorted high-confidence category ids under any store name."""
    confident_df = filter_confident_categories(
        compute_category_totals(trails_df, classifier), classifier.model
    )
    return confident_df.groupBy("store_id").agg(
        F.expr("sort_array(collect_set(category_id)) AS profile")
    )


def store_coverage(trails_df: DataFrame, classifier: Classifier) -> DataFrame:
    """Count each store's rows by their first failed check, and compute the share of items classified."""
    drop_conditions = {
        "incomplete": f"NOT ({IS_COMPLETE})",
        "empty": "bread_crumbs = ''",
        "no_item": "no_items <= 0",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {reason_code}"
        for reason_code, condition in enumerate(drop_conditions.values())
    )
    flagged_df = (
        trails_df.filter("store_id IS NOT NULL")
        .withColumn("flaw", F.expr(f"CASE {when_clauses} END"))
        .withColumns(
            {
                name: F.expr(f"if(flaw IS NULL, {name}, NULL)")
                for name in (TRAIL_COLUMN, "no_items")
            }
        )
    )
    usable_conditions = {
        "unknown": "flaw IS NULL AND density = 0",
        "kept": "density > 0",
    }
    status_conditions = {
        name: f"flaw = {reason_code}"
        for reason_code, name in enumerate(drop_conditions)
    } | usable_conditions
    return (
        classifier.score_totals(
            flagged_df, TRAIL_COLUMN, ["store_id", "flaw"], build_row_aggregates()
        )
        .groupBy("store_id")
        .agg(
            *(
                F.expr(f"sum(if({condition}, row_count, 0)) AS {status}_rows")
                for status, condition in status_conditions.items()
            ),
            *(
                F.expr(f"sum(if({condition}, no_items, 0)) AS {status}_items")
                for status, condition in usable_conditions.items()
            ),
        )
        .selectExpr(
            "*",
            "try_divide(kept_items, double(kept_items) + unknown_items) AS coverage",
        )
    )


def rank_store_categories(trails_df: DataFrame, classifier: Classifier) -> DataFrame:
    """Rank categories by item count per ``store_id``, labelling each store with its latest name."""
    aggregates = [
        *build_row_aggregates(),
        F.expr("max(unix_micros(received_at)) AS latest"),
    ]
    totals_df = (
        classifier.score_totals(
            filter_usable_rows(trails_df),
            TRAIL_COLUMN,
            NAMED_STORE_KEYS,
            aggregates,
            featureless="drop",
        )
        .groupBy(*NAMED_STORE_KEYS, "class_idx")
        .agg(
            *sum_columns("no_items"),
            F.expr("sum(no_items * confidence) AS weighted"),
            F.expr("max(latest) AS latest"),
        )
    )
    totals_df = materialize(totals_df, "assortment")
    store_names_df = totals_df.groupBy("store_id").agg(
        F.expr("min(struct(-latest, store_name)).store_name AS store_name"),
        F.expr("count(DISTINCT store_name) AS name_count"),
    )
    return (
        totals_df.groupBy("store_id", classifier.model.category_id())
        .agg(*sum_columns("no_items", "weighted"))
        .join(store_names_df, "store_id")
        .selectExpr(
            "store_id",
            "category_id",
            "store_name",
            "name_count",
            "no_items",
            "no_items / sum(no_items) OVER (PARTITION BY store_id) AS item_share",
            "weighted / no_items AS probability",
            f"weighted / no_items > {CONFIDENCE_THRESHOLD}d AS confident",
            "row_number() OVER (PARTITION BY store_id ORDER BY no_items DESC, category_id) AS share_rank",
        )
    )


def store_focus(
    mixes_df: DataFrame, model: Model, core_share: float = 0.8
) -> DataFrame:
    """Compute category concentration metrics for each store.

    ``effective_categories`` is the inverse of the summed squared shares (inverse Simpson index).
    ``core_categories`` is the number of top classes needed to reach a cumulative share of ``core_share``.
    """
    core_count_sql = f"""
        aggregate(sort_array(mix, false), struct(0d AS covered, 0 AS taken), (so_far, share) ->
            if(so_far.covered >= {core_share}d, so_far,
               struct(so_far.covered + share AS covered, so_far.taken + 1 AS taken))).taken
    """
    return mixes_df.withColumn("class_idx", argmax_with_tolerance("mix")).select(
        "store_id",
        model.category_id(),
        "no_items",
        F.expr("mix[class_idx] AS main_share"),
        F.expr(
            "1 / aggregate(mix, 0d, (total, share) -> total + share * share) AS effective_categories"
        ),
        F.expr(f"{core_count_sql} AS core_categories"),
    )


def compute_monthly_drift(trails_df: DataFrame, classifier: Classifier) -> DataFrame:
    """Compare each store's monthly mix with its previous crawl month; ``overlap`` is 1 if unchanged."""
    model = classifier.model
    dated_df = trails_df.filter("crawled_at IS NOT NULL").withColumn(
        "crawl_month", utc_month("crawled_at")
    )
    monthly_mixes_df = with_mix(
        store_totals(
            score_usable_rows(dated_df, classifier), model, ["store_id", "crawl_month"]
        )
    )
    store_window = Window.partitionBy("store_id").orderBy("crawl_month")
    return (
        monthly_mixes_df.withColumn(
            "category_id", model.category_id(argmax_with_tolerance("mix"))
        )
        .withColumn(
            "previous",
            F.expr("lag(struct(crawl_month, no_items, category_id, mix))").over(
                store_window
            ),
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "store_id",
            "crawl_month",
            "previous.crawl_month AS previous_month",
            "no_items",
            "previous.no_items AS previous_items",
            "category_id",
            "previous.category_id AS previous_category_id",
            """aggregate(zip_with(mix, previous.mix, (later, earlier) -> least(later, earlier)),
                         0d, (total, shared) -> total + shared) AS overlap""",
        )
    )
