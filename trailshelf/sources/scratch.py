"""Scratch space on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trailshelf.sources.filesystem import TemporaryFolder, exists

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_table_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to the system temp directory."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark_context.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


def _create_temporary_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return TemporaryFolder(
        spark, _scope_folder.get() or get_scratch_root(spark), f"trailshelf-{label}"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the scope or application exits."""
    return _create_temporary_folder(spark, label).location


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in a new scratch directory, for writers that must create their output directory."""
    return f"{create_scratch_folder(spark, label)}/data"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created inside the block on exit, so long-running jobs do not accumulate it."""
    folder = TemporaryFolder(spark, get_scratch_root(spark), "trailshelf-scope")
    token = _scope_folder.set(folder.location)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.discard()


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage like a checkpoint, and also gives downstream queries column pruning
    and accurate size statistics for join planning.
    """
    spark = df.sparkSession
    folder = _create_temporary_folder(spark, label)
    df.write.parquet(f"{folder.location}/data", partitionBy=partition_by)
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder.location}/data")
    _table_folders[materialized_df] = folder
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files of ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            folder.discard()


def materialize_with_metric(
    df: DataFrame, label: str, metric_sql: str = "count(*)"
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and compute one SQL aggregate over its rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.expr(metric_sql).alias("measure")), label
    )
    return materialized_df, observation.get["measure"]


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    return spark.sql(f"SELECT inline(cast(NULL AS array<struct<{schema}>>)) LIMIT 0")


def is_still_stored(table: DataFrame) -> bool:
    """Return whether all of a materialized table's files exist. A retention policy may delete them mid-session."""
    return all(exists(table.sparkSession, unquote(uri)) for uri in table.inputFiles())
