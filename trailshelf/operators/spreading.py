"""Repartition scoring input so that the task count scales with input size.

A scoring task holds the tokens of all its texts and a sum for each text and class, which takes many
times the memory of its input. By default, Spark sizes tasks by input bytes alone and caps the task
count at the session's number of shuffle partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailshelf.settings import SCORING_BYTES_PER_TASK, SHUFFLE_PARTITIONS

PartitionStrategy = Literal["hash", "range", None]
"""How texts are partitioned across tasks.

``hash`` lets downstream joins on the keys avoid a shuffle. ``range`` co-locates rows with the same leading
keys in as few partitions as possible, which helps partial aggregation. ``None`` skips repartitioning.
"""

# Once the task count reaches this cap, partitions grow instead and may spill to disk.
_MAX_TASKS = 100_000
# Spark estimates a source of unknown size at eight exabytes, or a fraction of that after column pruning.
_UNKNOWN_SIZE_BYTES = 2**50
# Hot keys are detected in this fraction of the rows. Counts up to _CHANCE_COUNT may be sampling noise.
_SAMPLED_SHARE, _CHANCE_COUNT = 0.01, 10


def repartition_texts(
    texts: DataFrame, keys: Sequence[Column | str], strategy: PartitionStrategy
) -> DataFrame:
    """Repartition ``texts`` by ``keys``, with one task per ``SCORING_BYTES_PER_TASK`` of source data.

    Skips the shuffle if the session already provides that many tasks. The check does not trigger a Spark job.
    """
    task_count = strategy and _estimate_task_count(texts)
    return _repartition(texts, keys, strategy, task_count) if task_count else texts


def repartition_and_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    strategy: PartitionStrategy,
) -> DataFrame:
    """Aggregate ``df`` by ``keys``, partitioning the result as ``repartition_texts`` does.

    Rows are repartitioned first so that no task sorts or aggregates an entire input split or shuffle
    partition. Only hot keys, whose groups are too large for one task, are aggregated map-side, and the
    results then need a second shuffle. Hot keys are detected by sampling, which affects partition
    balance but never the result.
    """
    task_count = strategy and _estimate_task_count(df)
    if not task_count:
        return df.groupBy(*keys).agg(*aggs)
    key_hash = F.xxhash64(*keys)
    hot_key_hashes = _find_hot_key_hashes(df, key_hash, task_count)
    if not hot_key_hashes:
        return _repartition(df, keys, strategy, task_count).groupBy(*keys).agg(*aggs)
    hot_key_totals = df.filter(key_hash.isin(hot_key_hashes)).groupBy(*keys).agg(*aggs)
    other_totals = (
        _repartition(
            df.filter(~key_hash.isin(hot_key_hashes)), keys, "hash", task_count
        )
        .groupBy(*keys)
        .agg(*aggs)
    )
    return _repartition(other_totals.union(hot_key_totals), keys, strategy, task_count)


def _estimate_task_count(df: DataFrame) -> int | None:
    """Return the task count needed for the sources of ``df``, or ``None`` if the session already provides enough."""
    spark = df.sparkSession
    task_count = min(
        math.ceil(_estimate_source_bytes(df) / SCORING_BYTES_PER_TASK.value(spark)),
        _MAX_TASKS,
    )
    return (
        task_count
        if task_count
        > min(SHUFFLE_PARTITIONS.value(spark), spark.sparkContext.defaultParallelism)
        else None
    )


def _repartition(
    df: DataFrame,
    keys: Sequence[Column | str],
    strategy: PartitionStrategy,
    task_count: int,
) -> DataFrame:
    if strategy == "range":
        return df.repartitionByRange(task_count, *keys)
    # Avoid the session's shuffle partition count: Spark eliminates a shuffle identical to the previous
    # one, and would then coalesce that shuffle's partitions.
    return df.repartition(
        task_count + (task_count == SHUFFLE_PARTITIONS.value(df.sparkSession)), *keys
    )


def _find_hot_key_hashes(df: DataFrame, key_hash: Column, task_count: int) -> list[int]:
    """Return the hashes of keys with more than one task's share of the rows. There are fewer than ``task_count``."""
    sample = df.sample(_SAMPLED_SHARE, seed=0).select(key_hash.alias("key_hash"))
    counts = dict(
        sample.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .limit(task_count)
        .collect()
    )
    threshold = max(counts.pop(None, 0) / task_count, _CHANCE_COUNT)
    return sorted(
        hash_value for hash_value, count in counts.items() if count > threshold
    )


def _estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the size of the tables, files or micro-batch that ``df`` reads, ignoring sources of unknown size."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)
