"""Streaming file sources for incoming data and for replaying historical data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from trailshelf.sources.archive import to_restored_file_lines
from trailshelf.sources.exports import to_file_lines
from trailshelf.sources.scratch import create_scratch_path

TRAIL_ROWS_SCHEMA = (
    "store_id bigint, store_name string, bread_crumbs string, no_items bigint, "
    "crawled_at timestamp, received_at timestamp"
)

# Replay in only a few micro-batches: larger batches are cheaper, and batching never affects results.
REPLAY_BATCHES = 2


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def read_export_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name, raw_line`` from the JSON Lines exports that arrive in ``folder``."""
    return to_file_lines(_create_stream_reader(spark, files_per_batch).text(folder))


def read_trail_row_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream timestamped trail rows from the Parquet files that arrive in ``folder``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(TRAIL_ROWS_SCHEMA)
        .parquet(folder)
    )


def _write_replay_files(
    df: DataFrame, file_format: str, num_batches: int, partition_by: str | None = None
) -> tuple[str, int]:
    """Write ``df`` as enough files for ``num_batches`` without a shuffle; return the path and files per batch."""
    spark = df.sparkSession
    folder = create_scratch_path(spark, "replay")
    df.write.save(
        folder,
        file_format,
        partitionBy=partition_by,
        maxRecordsPerFile=math.ceil(df.count() / num_batches),
    )
    files = spark.read.load(folder, file_format, df.schema).inputFiles()
    return folder, math.ceil(len(files) / num_batches)


def replay_trail_rows(
    trails_df: DataFrame, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a DataFrame of trail rows as a stream, to backfill or test a streaming job."""
    return read_trail_row_stream(
        trails_df.sparkSession, *_write_replay_files(trails_df, "parquet", num_batches)
    )


def replay_export_lines(
    lines_df: DataFrame, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay archived export lines as a file stream, preserving the original file names."""
    folder, files_per_batch = _write_replay_files(
        lines_df.select("raw_line", "file_name"), "text", num_batches, "file_name"
    )
    return to_restored_file_lines(
        _create_stream_reader(lines_df.sparkSession, files_per_batch), folder
    )
