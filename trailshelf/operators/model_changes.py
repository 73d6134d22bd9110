"""Compare a model's predictions with those of a candidate replacement or a pruned copy."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailshelf.functions.text import TEXT_KEY
from trailshelf.operators.classifier import Classifier, FeaturelessPolicy
from trailshelf.operators.stores import (
    NAMED_STORE_KEYS,
    with_category_scores,
    compute_category_totals,
)
from trailshelf.operators.trails import (
    CONFIDENCE_THRESHOLD,
    TRAIL_COLUMN,
    build_row_aggregates,
    sum_columns,
    filter_usable_rows,
)
from trailshelf.sources.model_files import Model, read_model, write_model


def _compare_predictions(
    df: DataFrame, before: Classifier, after: Classifier, featureless: FeaturelessPolicy
) -> DataFrame:
    """Return each distinct usable trail's totals and its predicted categories, ``before_id`` and ``after_id``."""

    def predict(classifier: Classifier, output_col: str) -> DataFrame:
        scores = classifier.score_totals(
            filter_usable_rows(df),
            TRAIL_COLUMN,
            totals=build_row_aggregates(),
            featureless=featureless,
        )
        return scores.select(
            *TEXT_KEY,
            "row_count",
            "no_items",
            classifier.model.predicted_id().alias(output_col),
        )

    after_predictions = predict(after, "after_id").select(*TEXT_KEY, "after_id")
    return predict(before, "before_id").join(
        after_predictions.hint("merge"), list(TEXT_KEY)
    )


def model_transitions(
    df: DataFrame, current: Classifier, candidate: Classifier
) -> DataFrame:
    """Count usable rows, items and distinct trails for each pair of current and candidate categories."""
    return (
        _compare_predictions(df, current, candidate, featureless="keep")
        .groupBy(F.expr("before_id AS current_id"), F.expr("after_id AS candidate_id"))
        .agg(*sum_columns("row_count", "no_items"), F.expr("count(*) AS trails"))
    )


def compare_store_categories(
    df: DataFrame, current: Classifier, candidate: Classifier
) -> DataFrame:
    """Return store categories that are confident under either model, labelled ``kept``, ``gained`` or ``lost``."""
    join_keys = [*NAMED_STORE_KEYS, "category_id"]

    def compute_probabilities(classifier: Classifier, prefix: str) -> DataFrame:
        scores = with_category_scores(
            compute_category_totals(df, classifier), classifier.model
        )
        return scores.selectExpr(*join_keys, f"probability AS {prefix}_probability")

    current_confident, candidate_confident = (
        f"{prefix}_probability > {CONFIDENCE_THRESHOLD}d"
        for prefix in ("current", "candidate")
    )
    outcome_sql = f"CASE WHEN {current_confident} AND {candidate_confident} THEN 'kept' WHEN {candidate_confident} THEN 'gained' ELSE 'lost' END"
    return (
        compute_probabilities(current, "current")
        .join(compute_probabilities(candidate, "candidate"), join_keys, "full")
        .filter(f"{current_confident} OR {candidate_confident}")
        .selectExpr(
            *join_keys,
            f"{outcome_sql} AS outcome",
            "current_probability",
            "candidate_probability",
        )
    )


def prune_model(model: Model, output_dir: str, min_weight: float = 0.5) -> Model:
    """Drop weights with a magnitude below ``min_weight``, write the model to ``output_dir`` and reload it."""
    retained_coefficients = model.coefficients.filter(f"abs(weight) >= {min_weight}d")
    write_model(
        dataclasses.replace(model, coefficients=retained_coefficients), output_dir
    )
    return read_model(model.spark, output_dir)


def build_pruning_report(
    df: DataFrame, original: Classifier, pruned: Classifier
) -> DataFrame:
    """Count each class's stored weights and classified rows before and after pruning, and its unchanged rows."""
    weights_before = original.model.coefficients.select(
        original.model.category_id(), F.expr("1 AS weights_before")
    )
    weights_after = pruned.model.coefficients.select(
        pruned.model.category_id(), F.expr("1 AS weights_after")
    )
    row_counts = _compare_predictions(
        df, original, pruned, featureless="drop"
    ).selectExpr(
        """stack(2, before_id, row_count, 0L, if(before_id = after_id, row_count, 0L),
                    after_id, 0L, row_count, 0L) AS (category_id, rows_before, rows_after, rows_both)"""
    )
    combined = original.model.class_table()
    for counts in (weights_before, weights_after, row_counts):
        combined = combined.unionByName(counts, allowMissingColumns=True)
    aggs = sum_columns(
        "weights_before", "weights_after", "rows_before", "rows_after", "rows_both"
    )
    return combined.groupBy("category_id").agg(*aggs).fillna(0)
