"""Restore files from archive tables that store one row per line or one row per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from trailshelf.sources.filesystem import list_names
from trailshelf.sources.scratch import create_empty_table


def restore_files(lines_df: DataFrame, folder: str) -> None:
    """Write ``file_name, raw_line`` rows as text files under ``folder``.

    Each file becomes a ``file_name=...`` partition with one part file per task that held its lines.
    This avoids a shuffle and keeps a very large file from being written by a single task.
    """
    lines_df.select("file_name", "raw_line").write.partitionBy("file_name").text(folder)


def to_restored_file_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read ``file_name=...`` partitions as ``file_name, raw_line`` with a batch or streaming reader."""
    restored_df = reader.schema("value string, file_name string").text(
        folder, lineSep="\n"
    )
    return restored_df.selectExpr(
        "coalesce(file_name, '') AS file_name", "value AS raw_line"
    )


def read_restored_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``restore_files`` as ``file_name, raw_line``, with the original file names."""
    if not list_names(spark, folder):
        return create_empty_table(spark, "file_name string, raw_line string")
    return to_restored_file_lines(spark.read, folder)


def restore_model(model_files_df: DataFrame, model_name: str, folder: str) -> None:
    """Write the archived model ``model_name`` as the only file in ``folder``."""
    model_files_df.filter(F.col("model_name") == model_name).select(
        "model_json"
    ).write.text(folder)
