"""Read JSON Lines trail exports, validate each line and quarantine the invalid ones."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailshelf.functions.strict_json import is_json_object, parse_json_object
from trailshelf.sources.scratch import materialize_with_metric

_LOG = logging.getLogger(__name__)

# Export schema as (JSON field name, trail column name, data type).
EXPORT_FIELDS = (
    ("storeId", "store_id", "BIGINT"),
    ("storeName", "store_name", "STRING"),
    ("breadCrumbs", "bread_crumbs", "STRING"),
    ("noItems", "no_items", "BIGINT"),
)
TRAIL_COLUMNS = tuple(column for _, column, _ in EXPORT_FIELDS)

_INVALID_LINE_MESSAGE = (
    "concat('Invalid line (', reason, ') in ', file_name, ': ', raw_line)"
)

# Spark coerces any JSON value in a string field to text. Only matching text can come from a non-string value.
_MAYBE_NON_STRING_PATTERN = r'^([\[{"0-9-]|true$|false$)'


class InvalidLineError(ValueError):
    """Raised in strict mode when a non-blank line is invalid."""


def to_file_lines(text_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming scan of text files to ``file_name, raw_line``."""
    return text_df.selectExpr("_metadata.file_name AS file_name", "value AS raw_line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed text from a file, directory or glob as ``file_name, raw_line``."""
    return to_file_lines(spark.read.text(path, recursiveFileLookup=True))


def _get_invalid_reason() -> Column:
    """Return the reason ``raw_line`` is invalid, or null. Fields are parsed as variants to check their JSON types."""
    has_missing_field = " OR ".join(
        f"line.{name} IS NULL OR is_variant_null(line.{name})"
        for name, _, _ in EXPORT_FIELDS
    )
    has_wrong_type = " OR ".join(
        f"schema_of_variant(line.{name}) != '{dtype}'"
        for name, _, dtype in EXPORT_FIELDS
    )
    variants = f"from_json(raw_line, '{', '.join(f'{name} VARIANT' for name, _, _ in EXPORT_FIELDS)}')"
    field_error = f"CASE WHEN {has_missing_field} THEN 'missing_field' WHEN {has_wrong_type} THEN 'wrong_type' END"
    return (
        F.when(F.expr(r"btrim(raw_line, ' \t') = ''"), "blank")
        .when(~is_json_object("raw_line"), "malformed")
        .otherwise(F.expr(f"transform(array({variants}), line -> {field_error})[0]"))
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line, adding the four trail columns and a ``reason`` that is null for valid lines.

    Most lines need only one parse; only potentially invalid ones get further checks. The parsed struct
    is wrapped in a generator, because Spark would otherwise repeat the parse for each downstream filter.
    """
    fields = parse_json_object(
        "raw_line", [f"{name} {dtype}" for name, _, dtype in EXPORT_FIELDS]
    )
    passes_fast_check = " AND ".join(
        (
            f"{column} NOT RLIKE r'{_MAYBE_NON_STRING_PATTERN}'"
            if dtype == "STRING"
            else f"{column} IS NOT NULL"
        )
        for _, column, dtype in EXPORT_FIELDS
    )
    reason = F.when(F.expr(passes_fast_check), None).otherwise(_get_invalid_reason())
    return (
        lines_df.withColumn("fields", F.explode_outer(F.array(fields)))
        .selectExpr(
            "*", *(f"fields.{name} AS {column}" for name, column, _ in EXPORT_FIELDS)
        )
        .select(*lines_df.columns, reason.alias("reason"), *TRAIL_COLUMNS)
    )


def parse_and_materialize(lines_df: DataFrame) -> DataFrame:
    """Materialize the output of ``parse_lines`` for reuse. Only invalid lines keep their ``raw_line``."""
    parsed_df = parse_lines(lines_df).withColumn(
        "raw_line", F.expr("nvl2(reason, raw_line, NULL)")
    )
    materialized_df, invalid_count = materialize_with_metric(
        parsed_df, "parsed-lines", "count_if(reason != 'blank')"
    )
    if invalid_count:
        _LOG.warning("%d input lines are invalid and will not be scored", invalid_count)
    return materialized_df


def get_valid_trails(parsed_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the trails from valid lines. With ``strict``, a non-blank invalid line fails the read."""
    on_invalid = (
        f"if(reason = 'blank', false, raise_error({_INVALID_LINE_MESSAGE}))"
        if strict
        else "false"
    )
    return parsed_df.filter(f"if(reason IS NULL, true, {on_invalid})").select(
        "file_name", *TRAIL_COLUMNS
    )


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid and blank lines with their original text and rejection reason."""
    source_columns = [
        name
        for name in parsed_df.columns
        if name not in (*TRAIL_COLUMNS, "reason", "raw_line")
    ]
    return parsed_df.filter("reason IS NOT NULL").select(
        *source_columns, "reason", "raw_line"
    )


def require_valid_lines(parsed_df: DataFrame) -> None:
    """Eagerly check the lines and raise ``InvalidLineError`` if any non-blank line is invalid."""
    first_error = (
        parsed_df.filter("reason != 'blank'").selectExpr(_INVALID_LINE_MESSAGE).first()
    )
    if first_error:
        raise InvalidLineError(first_error[0])


def read_breadcrumbs(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read export files into ``file_name, store_id, store_name, bread_crumbs, no_items``."""
    return get_valid_trails(parse_lines(read_lines(spark, path)), strict)
