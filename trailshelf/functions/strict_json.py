"""Strict JSON parsing that rejects non-standard input Spark accepts by default."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STANDARD_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_standard_json(json_col: Column | str, schema: str, **options: str) -> Column:
    """Parse with ``from_json``, rejecting single quotes and unquoted ``NaN`` or ``Infinity``."""
    return F.from_json(json_col, schema, STANDARD_JSON_OPTIONS | options)


def parse_json_object(json_col: str, fields: Sequence[str]) -> Column:
    """Parse a column into a struct of ``fields``, or return null unless it is exactly one JSON object.

    Spark stops after the first JSON value and ignores trailing content. To detect that content, the
    text is wrapped in an array that ends with a sentinel. The sentinel is a hash of the text, so it
    only appears as the second element if the parser consumed the entire text as a single value.
    """
    sentinel = F.xxhash64(json_col)
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(',{"__seal":'), sentinel.cast("string"), F.lit("}]")
    )
    elements = parse_standard_json(
        wrapped_json, f"array<struct<{', '.join([*fields, '__seal bigint'])}>>"
    )

    def unwrap_if_sentinel_matches(parsed: Column) -> Column:
        return F.when(F.get(parsed, 1)["__seal"] == sentinel, F.get(parsed, 0))

    return F.transform(F.array(elements), unwrap_if_sentinel_matches)[0]


def is_json_object(json_col: str) -> Column:
    """Return whether a column contains exactly one JSON object, ignoring surrounding whitespace."""
    return parse_json_object(json_col, fields=()).isNotNull()
