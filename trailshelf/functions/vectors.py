"""Column expressions for vectors stored as arrays with one element per class.

Arguments are SQL expressions. Storing a distribution as one array instead of one row per class
means aggregations use a single hash table entry and shuffles move one key per vector.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound on floating-point differences caused by summation order.
TIE_TOLERANCE = 1e-9


def vector_literal(values: Iterable[float]) -> Column:
    """Build a literal array of doubles."""
    return F.expr(f"array({', '.join(f'{float(value)!r}d' for value in values)})")


def vector_sum(vector: str, size: int, weight: str | None = None) -> Column:
    """Aggregate ``vector`` into an element-wise sum, optionally multiplying each row by ``weight``."""
    factor = f"({weight}) * " if weight else ""
    sums = (f"sum({factor}get({vector}, {index}))" for index in range(size))
    return F.expr(f"array({', '.join(sums)})")


def weighted_mean(vector: str, size: int, weight: str) -> Column:
    """Aggregate ``vector`` into an element-wise weighted mean. ``weight`` must be positive."""
    means = (
        f"sum(({weight}) * get({vector}, {index})) / sum({weight})"
        for index in range(size)
    )
    return F.expr(f"array({', '.join(means)})")


def sum_by_index(value: str, index: str, size: int) -> Column:
    """Aggregate into an array whose element ``i`` is the sum of ``value`` over rows where ``index = i``."""
    sums = (f"sum(if({index} = {position}, {value}, 0))" for position in range(size))
    return F.expr(f"array({', '.join(sums)})")


def vector_divide(vector: str, divisor: str) -> Column:
    """Divide every element by ``divisor``."""
    return F.expr(f"transform({vector}, element -> element / ({divisor}))")


def _if_positive_total(vector: str, result_expr: str, if_zero: str) -> Column:
    """Return ``result_expr`` if the vector's sum (available to it as ``total``) is positive, else ``if_zero``."""
    finish_lambda = f"total -> if(total > 0, {result_expr}, {if_zero})"
    return F.expr(
        f"aggregate({vector}, 0d, (total, element) -> total + element, {finish_lambda})"
    )


def as_shares(vector: str, if_zero: str = "NULL") -> Column:
    """Normalize the vector to sum to 1, or return ``if_zero`` if its sum is not positive."""
    return _if_positive_total(
        vector, f"transform({vector}, part -> part / total)", if_zero
    )


def largest_share(vector: str, if_zero: str = "NULL") -> Column:
    """Return the largest element of ``as_shares`` without normalizing the whole vector."""
    return _if_positive_total(vector, f"array_max({vector}) / total", if_zero)


def index_of_max(vector: str, if_zero: str = "NULL") -> Column:
    """Return the zero-based index of the first maximum, or ``if_zero`` if no element is positive."""
    return F.expr(
        f"if(array_max({vector}) > 0, int(array_position({vector}, array_max({vector})) - 1), {if_zero})"
    )


def argmax_with_tolerance(vector: str) -> Column:
    """Return the zero-based index of the first element within ``TIE_TOLERANCE`` of the maximum."""
    lower_bounds = (
        f"array_repeat(array_max({vector}) - {TIE_TOLERANCE}d, size({vector}))"
    )
    within_tolerance = f"zip_with({vector}, {lower_bounds}, (element, least_top) -> element >= least_top)"
    return F.expr(f"int(array_position({within_tolerance}, true) - 1)")


def top_k_indices(vector: str, k: int) -> Column:
    """Return the indices of the ``k`` largest elements, largest first, breaking ties by lowest index."""
    sort_keys = f"transform({vector}, (element, idx) -> struct(-element AS negated, idx AS idx))"
    return F.expr(f"slice(sort_array({sort_keys}), 1, {k}).idx")
