"""Cached token counting, so each distinct text is encoded only once within and across runs.

The cache is a Parquet table of ``content_digest, n_tokens``, partitioned by ``tokenizer_digest``.
Each run appends its own ``run`` partition. Entries are deterministic and immutable, so a failed
or concurrent run can at worst leave redundant entries.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailshelf.llm.tokenizing import Encoder
from trailshelf.llm.workers import LARGE_BLOCK_BYTES, BroadcastModel, map_text_blocks
from trailshelf.operators.joins import salted_join
from trailshelf.sources.filesystem import exists
from trailshelf.sources.scratch import (
    create_empty_table,
    materialize,
    materialize_with_metric,
)

_CACHE_ENTRY_SCHEMA = "content_digest binary, n_tokens bigint"


class TokenCounts(NamedTuple):
    """Per-row token counts and the number of distinct texts that had to be encoded (cache misses)."""

    counts: DataFrame
    encoded_texts: int


def _read_cache_entries(spark: SparkSession, path: str) -> DataFrame:
    if not exists(spark, path):
        return create_empty_table(spark, _CACHE_ENTRY_SCHEMA)
    return spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(
        path, recursiveFileLookup=True
    )


def _encode_cache_misses(
    contents: DataFrame, misses: DataFrame, encoder: Encoder
) -> DataFrame:
    """Compute cache entries for the misses. Each miss identifies one copy of its text, avoiding skew from duplicates."""
    broadcast_encoder = BroadcastModel(contents.sparkSession, encoder)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return broadcast_encoder.get().encode(texts).value_lengths().cast(pa.int64())

    uncached = contents.join(misses, misses.columns, "left_semi").dropDuplicates(
        misses.columns
    )
    return uncached.select(
        "content_digest",
        map_text_blocks(
            count_batch_tokens, "content", "bigint", LARGE_BLOCK_BYTES
        ).alias("n_tokens"),
    )


def count_tokens(docs: DataFrame, encoder: Encoder, cache_path: str) -> TokenCounts:
    """Compute ``doc_id, n_bytes, n_tokens`` per row, encoding only cache misses and appending them to ``cache_path``.

    Texts are never truncated. A null text is treated as empty, with zero bytes and zero tokens. Null
    ids and duplicate rows pass through, and identical texts are encoded once. Other columns are
    ignored. Empty input produces empty output and leaves the cache unchanged.
    """
    spark = docs.sparkSession
    partition_path = f"{cache_path}/tokenizer_digest={encoder.version_digest}"
    contents = docs.select(
        "doc_id",
        F.expr("xxhash64(doc_id) AS copy"),
        F.expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        encoder.normalized("text").alias("content"),
    ).withColumn("content_digest", F.expr("coalesce(unhex(sha2(content, 256)), X'')"))
    digests = materialize(contents.drop("content"), "content-digests")

    distinct_digests = digests.groupBy("content_digest").agg(
        F.min("copy").alias("copy")
    )
    lookups = distinct_digests.join(
        _read_cache_entries(spark, partition_path), "content_digest", "left"
    ).dropDuplicates(["content_digest"])
    lookups, miss_count = materialize_with_metric(
        lookups, "cache-lookups", "count_if(n_tokens IS NULL)"
    )
    cached_counts = lookups.filter("n_tokens IS NOT NULL").drop("copy")
    if miss_count:
        run_path = f"{partition_path}/run={uuid.uuid4().hex}"
        # Materialize the misses for accurate size statistics, so Spark avoids shuffling the texts when misses are few.
        misses = materialize(
            lookups.filter("n_tokens IS NULL").drop("n_tokens"), "cache-misses"
        )
        _encode_cache_misses(contents, misses, encoder).write.parquet(run_path)
        cached_counts = cached_counts.unionByName(_read_cache_entries(spark, run_path))

    counts = salted_join(
        digests.drop("copy"), cached_counts, ["content_digest"]
    ).select("doc_id", "n_bytes", "n_tokens")
    return TokenCounts(counts, miss_count)
