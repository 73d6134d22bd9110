"""Model calibration with a single exponent that sharpens or flattens the predicted probabilities.

This is temperature scaling (Guo et al., 2017). It never changes the predicted class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from trailshelf.sources.model_files import Model
from trailshelf.sources.scratch import create_empty_table, materialize

_MAX_STEPS = 60


def fit_exponent(
    scored: DataFrame,
    model: Model,
    lower_bound: float = 0.1,
    upper_bound: float = 10.0,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Fit the calibration exponent that minimizes mean log loss.

    Uses the rows from ``score_labelled`` that have at least one feature and a label matching a model
    class. The loss is convex in the exponent, so Newton's method with a bisection fallback reaches
    the minimum within ``tolerance`` in a few iterations.

    Returns one row of ``row_count, loss_before, exponent, loss_after``, or an empty DataFrame if
    there are no usable labels.
    """
    log_sigmoids = (
        "transform(margins, margin -> least(margin, 0d) - log1p(exp(-abs(margin))))"
    )
    examples = (
        scored.filter("density > 0")
        .select(
            "row_count",
            model.class_named("label").alias("truth"),
            F.expr(f"{log_sigmoids} AS logs"),
        )
        .filter("truth IS NOT NULL")
        .withColumn(
            "logs",
            F.expr(
                "zip_with(logs, array_repeat(array_max(logs), size(logs)), (x, top) -> x - top)"
            ),
        )
    )
    examples = materialize(examples, "calibration")

    exponent = 1.0
    initial = current = _log_loss_with_derivatives(examples, exponent)
    if not initial.row_count:
        return create_empty_table(
            model.spark,
            "row_count bigint, loss_before double, exponent double, loss_after double",
        )
    for _ in range(_MAX_STEPS):
        lower_bound, upper_bound = (
            (lower_bound, exponent) if current.slope > 0 else (exponent, upper_bound)
        )
        if abs(current.slope) * (upper_bound - lower_bound) <= tolerance:
            break
        newton_estimate = (
            exponent - current.slope / current.curvature
            if current.curvature > 0
            else exponent
        )
        exponent = (
            newton_estimate
            if lower_bound < newton_estimate < upper_bound
            else (lower_bound + upper_bound) / 2
        )
        current = _log_loss_with_derivatives(examples, exponent)
    else:
        raise RuntimeError(f"The exponent did not converge in {_MAX_STEPS} steps")

    metrics = {
        "loss_before": initial.loss,
        "exponent": exponent,
        "loss_after": current.loss,
    }
    return model.spark.range(1, numPartitions=1).select(
        F.lit(initial.row_count).cast("bigint").alias("row_count"),
        *(F.lit(value).cast("double").alias(name) for name, value in metrics.items()),
    )


def _log_loss_with_derivatives(examples: DataFrame, exponent: float) -> Row:
    """Compute the mean log loss and its first two derivatives at ``exponent``."""
    moment_exprs = (
        f"aggregate(logs, 0d, (total, x) -> total + {factor} * exp({exponent!r}d * x)) AS {name}"
        for name, factor in (("mass", "1"), ("linear", "x"), ("squared", "x * x"))
    )
    row_exprs = {
        "loss": f"ln(mass) - {exponent!r}d * logs[truth]",
        "slope": "linear / mass - logs[truth]",
        "curvature": "squared / mass - pow(linear / mass, 2)",
    }
    mean_exprs = (
        f"sum(row_count * ({expr})) / sum(row_count) AS {name}"
        for name, expr in row_exprs.items()
    )
    return (
        examples.selectExpr("*", *moment_exprs)
        .selectExpr(*mean_exprs, "sum(row_count) AS row_count")
        .first()
    )
