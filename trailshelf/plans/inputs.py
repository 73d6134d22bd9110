"""Jobs that read and validate the inputs: exports, model files and the dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailshelf.operators import lexicon
from trailshelf.operators.trails import IS_COMPLETE
from trailshelf.plans.warehouse import Warehouse
from trailshelf.sources import exports, model_files
from trailshelf.sources.archive import read_restored_files, restore_files
from trailshelf.sources.results import publish
from trailshelf.sources.scratch import create_scratch_folder, create_scratch_path


def _restore_and_read_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    restored_path = create_scratch_path(spark, "restored")
    restore_files(Warehouse(spark, folder).table(table), restored_path)
    return read_restored_files(spark, restored_path)


def read_breadcrumbs(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Read the archived JSON-lines exports into the typed trail table."""
    lines_df = _restore_and_read_lines(spark, folder, "breadcrumb_lines")
    return exports.get_valid_trails(exports.parse_lines(lines_df), strict)


def rejected_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid export lines, each with its rejection reason."""
    parsed_df = exports.parse_lines(Warehouse(spark, folder).table("breadcrumb_lines"))
    return publish(
        exports.get_invalid_lines(parsed_df),
        output or create_scratch_folder(spark, "quarantine"),
    )


def export_breadcrumbs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the complete trail rows as gzip JSON lines, in the format that the main job reads."""
    complete_df = Warehouse(spark, folder).table("breadcrumbs").filter(IS_COMPLETE)
    return publish(
        complete_df.select(*exports.TRAIL_COLUMNS),
        output or create_scratch_folder(spark, "export"),
    )


def validate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every model file before it is used for scoring."""
    return model_files.validate_models(Warehouse(spark, folder).table("model_files"))


def model_classes(spark: SparkSession, folder: str) -> DataFrame:
    """List the classes of every valid model."""
    return model_files.extract_model_classes(
        Warehouse(spark, folder).table("model_files")
    )


def model_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """List the features of every valid model with their indices."""
    return model_files.extract_model_vocabulary(
        Warehouse(spark, folder).table("model_files")
    )


def model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """List the sparse weights of every valid model."""
    return model_files.extract_model_coefficients(
        Warehouse(spark, folder).table("model_files")
    )


def lexicon_forms(spark: SparkSession, folder: str) -> DataFrame:
    """List every word form covered by the archived dictionary files, with its lemmas."""
    lines_df = _restore_and_read_lines(spark, folder, "dictionary_lines")
    return lexicon.build_lexicon_forms(
        lines_df, Warehouse(spark, folder).table("suffix_rules")
    )
