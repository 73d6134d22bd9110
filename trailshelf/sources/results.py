"""Read and write published results as gzipped JSON Lines with camelCase field names."""

from __future__ import annotations

import itertools
import re
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from trailshelf.sources.filesystem import list_names

PREDICTIONS_SCHEMA = (
    "store_id BIGINT, bread_crumb STRING, category_id BIGINT, category STRING, "
    "no_items BIGINT, probability DOUBLE, sparsity DOUBLE"
)

_JSON_PART_FILE_PATTERN = re.compile(r"part-.*\.json(\.gz)?")


def field_name(column: str) -> str:
    """Convert a column name to camelCase: ``store_id`` becomes ``storeId``, and ``p_31450`` is unchanged."""
    return re.sub(r"_([a-z])", lambda match: match[1].upper(), column)


def require_disjoint_paths(*paths: str) -> None:
    """Raise ``ValueError`` if any path equals or is nested under another."""
    for inner, outer in itertools.permutations(paths, 2):
        if PurePosixPath(inner).is_relative_to(outer):
            raise ValueError(
                f"Input and outputs need folders of their own, but {inner} overlaps {outer}"
            )


def write_json_gzip(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as gzipped JSON Lines, preserving row order and overwriting previous output.

    To protect unrelated data, raises ``FileExistsError`` if ``folder`` contains anything but JSON part files.
    """
    unexpected_files = [
        name
        for name in list_names(rows.sparkSession, folder)
        if not _JSON_PART_FILE_PATTERN.fullmatch(name)
    ]
    if unexpected_files:
        raise FileExistsError(
            f"Refusing to replace {folder}, which holds {unexpected_files[0]}"
        )
    renamed_df = rows.toDF(*map(field_name, rows.columns))
    renamed_df.write.json(folder, mode="overwrite", compression="gzip")


def read_json_gzip(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_json_gzip``. A malformed record fails the read."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    file_schema = StructType(
        [StructField(field_name(field.name), field.dataType) for field in target_schema]
    )
    json_df = spark.read.json(
        folder, file_schema, mode="FAILFAST", recursiveFileLookup=True
    )
    return json_df.toDF(*target_schema.names)


def publish(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to ``folder`` and return a DataFrame that reads the output back."""
    write_json_gzip(rows, folder)
    return read_json_gzip(rows.sparkSession, folder, rows.schema)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of trail predictions written by the batch or streaming job."""
    return read_json_gzip(spark, folder, PREDICTIONS_SCHEMA)
