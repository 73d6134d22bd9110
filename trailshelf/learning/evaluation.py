"""Metrics for evaluating a model against labels. ``scored`` is the output of ``score_labelled``."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailshelf.operators.trails import sum_columns
from trailshelf.sources.model_files import Model

_CORRECT_COUNT_SQL = "sum(if(predicted = label, row_count, 0))"

# Scores are rounded to nine decimal places. They fit in 30 bits, split into 2^15 buckets of 2^15 values.
_SCORE_STEPS = 10**9
_BAND_BITS = 15


def precision_and_recall(scored: DataFrame, model: Model) -> DataFrame:
    """Compute counts, precision, recall and F1 for every category name in the model or the labels."""
    counts = scored.selectExpr(
        """stack(2, label, row_count, 0L, if(predicted = label, row_count, 0L),
                    predicted, 0L, row_count, 0L) AS (category, labelled, predicted, correct)"""
    )
    return (
        counts.filter("category IS NOT NULL")
        .union(model.class_table().selectExpr("category", "0L", "0L", "0L"))
        .groupBy("category")
        .agg(*sum_columns("labelled", "predicted", "correct"))
        .select(
            F.lit(model.name).alias("model_name"),
            "*",
            F.expr("try_divide(correct, predicted) AS precision_score"),
            F.expr("try_divide(correct, labelled) AS recall_score"),
            F.expr("try_divide(2 * correct, predicted + labelled) AS f1_score"),
        )
    )


def confusion_matrix(scored: DataFrame, model: Model) -> DataFrame:
    """Count rows by label and predicted category, with each count's share of the label total."""
    return (
        scored.groupBy("label", model.predicted_id().alias("predicted_id"))
        .agg(*sum_columns("row_count"))
        .selectExpr(
            "*", "row_count / sum(row_count) OVER (PARTITION BY label) AS label_share"
        )
    )


def calibration_table(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the accuracy and mean confidence of the predictions in each confidence bin."""
    return (
        scored.filter("density > 0")
        .groupBy(
            F.expr(
                f"if(confidence >= 1, {num_bins - 1}, int({num_bins} * confidence)) AS confidence_bin"
            )
        )
        .agg(
            *sum_columns("row_count"),
            F.expr(f"{_CORRECT_COUNT_SQL} AS correct"),
            F.expr(f"{_CORRECT_COUNT_SQL} / sum(row_count) AS accuracy"),
            F.expr("sum(row_count * confidence) / sum(row_count) AS mean_confidence"),
        )
        .filter("mean_confidence IS NOT NULL")
    )


def class_auc(scored: DataFrame, model: Model) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each class, counting ties as 0.5.

    Sorting all of a class's scores in one window partition would not scale. Concordant pairs (a positive
    scored above a negative) are counted within narrow score buckets first, and then across buckets.
    """

    def count_negatives_below(partition_by: str, order_by: str) -> str:
        return f"sum(negatives) OVER (PARTITION BY {partition_by} ORDER BY {order_by}) - negatives AS below"

    count_aggs = sum_columns("positives", "negatives")
    pair_counts = (
        scored.selectExpr(
            "label",
            "row_count",
            "posexplode_outer(probabilities) AS (class_idx, probability)",
        )
        .select("*", model.category())
        .groupBy(
            "class_idx", F.expr(f"int(rint(probability * {_SCORE_STEPS})) AS score")
        )
        .agg(
            F.expr("sum(if(label = category, row_count, 0)) AS positives"),
            F.expr("sum(if(label = category, 0, row_count)) AS negatives"),
        )
        .selectExpr("*", f"shiftright(score, {_BAND_BITS}) AS band")
        .selectExpr("*", count_negatives_below("class_idx, band", "score"))
        .groupBy("class_idx", "band")
        .agg(*count_aggs, F.expr("sum(positives * (below + negatives / 2)) AS wins"))
        .selectExpr("*", count_negatives_below("class_idx", "band"))
        .groupBy("class_idx")
        .agg(*count_aggs, F.expr("sum(wins + double(positives) * below) AS wins"))
    )
    return (
        model.class_table()
        .join(pair_counts, "class_idx", "left")
        .fillna(0)
        .selectExpr(
            "category_id",
            "positives",
            "negatives",
            "try_divide(wins, double(positives) * negatives) AS auc",
        )
    )


def category_thresholds(
    scored: DataFrame,
    model: Model,
    min_precision: Fraction = Fraction(9, 10),
    min_accepted: int = 10,
) -> DataFrame:
    """Find each class's lowest confidence threshold, in whole percent, that meets ``min_precision``."""
    max_threshold_sql = "if(confidence > int(confidence * 100) / 100d, int(confidence * 100), int(confidence * 100) - 1)"
    min_thresholds = (
        scored.filter("density > 0")
        .groupBy("class_idx", F.expr(f"{max_threshold_sql} AS last_passed"))
        .agg(
            F.expr("sum(row_count) AS accepted"),
            F.expr(f"{_CORRECT_COUNT_SQL} AS correct"),
        )
        .selectExpr("*", "explode_outer(sequence(0, last_passed)) AS threshold_percent")
        .groupBy("class_idx", "threshold_percent")
        .agg(*sum_columns("accepted", "correct"))
        .filter(f"accepted >= {min_accepted}")
        .filter(
            f"correct * {min_precision.denominator} >= accepted * {min_precision.numerator}"
        )
        .groupBy("class_idx")
        .agg(F.expr("min(struct(threshold_percent, accepted, correct)) AS lowest"))
    )
    return (
        model.class_table()
        .join(min_thresholds, "class_idx", "left")
        .select("category_id", "lowest.*")
    )
