"""Filtering, scoring and weighting of trail rows.

A trail row has ``store_id, store_name, bread_crumbs, no_items``. It is *usable* if none of these
is null, the trail is not empty and ``no_items`` is positive. It is *classifiable* if it is usable
and its trail has a feature in the model's vocabulary. Rows are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailshelf.operators.classifier import Classifier, FeaturelessPolicy
from trailshelf.sources.model_files import Model

TRAIL_COLUMN = "bread_crumbs"
IS_COMPLETE = "store_id IS NOT NULL AND store_name IS NOT NULL AND bread_crumbs IS NOT NULL AND no_items IS NOT NULL"

# A prediction, or a weighted mean of predictions, is high-confidence if strictly above this probability.
CONFIDENCE_THRESHOLD = 0.5


def build_row_aggregates() -> list[Column]:
    """Build the ``row_count`` and ``no_items`` aggregate expressions for a group of trail rows."""
    return [F.expr("count(*) AS row_count"), F.expr("sum(no_items) AS no_items")]


def sum_columns(*columns: str) -> list[Column]:
    """Build a sum expression for each column, aliased to the column's name."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def drop_empty_text(df: DataFrame, text_column: str = TRAIL_COLUMN) -> DataFrame:
    """Drop rows with null or empty text. Whitespace-only text is kept."""
    return df.filter(F.col(text_column) != "")


def filter_usable_rows(trails_df: DataFrame) -> DataFrame:
    """Return the complete rows with a non-empty trail and at least one item."""
    return drop_empty_text(trails_df.filter(f"{IS_COMPLETE} AND no_items > 0"))


def score_usable_rows(
    trails_df: DataFrame,
    classifier: Classifier,
    featureless: FeaturelessPolicy = "drop",
) -> DataFrame:
    """Score the usable rows and add a ``row_count`` of 1.

    Each distinct trail is scored once. Featureless trails are dropped by default.
    """
    return classifier.score_rows(
        filter_usable_rows(trails_df), TRAIL_COLUMN, featureless
    ).selectExpr("*", "1L AS row_count")


def aggregate_and_score_trails(
    trails_df: DataFrame,
    classifier: Classifier,
    group_keys: Sequence[str] = (),
    featureless: FeaturelessPolicy = "drop",
) -> DataFrame:
    """Group the usable rows by ``group_keys`` and trail, returning ``row_count, no_items`` and the scores.

    Featureless trails are dropped by default. This avoids a join but scores a trail once per group,
    so it works best when groups share few trails.
    """
    return classifier.score_totals(
        filter_usable_rows(trails_df),
        TRAIL_COLUMN,
        group_keys,
        build_row_aggregates(),
        featureless,
    )


def weight_by_items(scored_df: DataFrame) -> DataFrame:
    """Add the probabilities, the confidence and the density, each multiplied by ``no_items``."""
    return scored_df.selectExpr(
        "*",
        "transform(probabilities, probability -> no_items * probability) AS weighted_probabilities",
        "no_items * confidence AS weighted_confidence",
        "no_items * density AS weighted_density",
    )


def drop_no_signal(weighted_df: DataFrame) -> DataFrame:
    """Drop weighted rows that have no items or no in-vocabulary features."""
    return weighted_df.filter("weighted_density > 0")


def build_trail_predictions(scored_df: DataFrame, model: Model) -> DataFrame:
    """Return each scored row's predicted category.

    ``probability`` and ``sparsity`` are weighted by item count, so they can exceed 1.
    """
    return weight_by_items(scored_df).select(
        "store_id",
        F.expr("bread_crumbs AS bread_crumb"),
        model.category_id(),
        model.category(),
        "no_items",
        F.expr("weighted_confidence AS probability"),
        F.expr("weighted_density AS sparsity"),
    )


def unweight_predictions(predictions_df: DataFrame) -> DataFrame:
    """Recover each prediction's unweighted ``confidence`` and ``density``, both between 0 and 1."""
    return predictions_df.selectExpr(
        "store_id",
        "bread_crumb",
        "category_id",
        "no_items",
        "try_divide(probability, no_items) AS confidence",
        "try_divide(sparsity, no_items) AS density",
    )
