"""Skew-resistant joins: size-checked broadcasts and salting for hot keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, MapType, StringType, VariantType

from trailshelf.settings import BROADCAST_LIMIT, ROWS_PER_SALT, SHUFFLE_PARTITIONS
from trailshelf.sources.scratch import materialize_with_metric

# Key frequencies are estimated from a sample with about this many rows per salt.
_SAMPLE_ROWS_PER_SALT = 200
# Caps a key's salts at this many per shuffle partition, so salt buckets do not get too small.
_PARTS_PER_TASK = 4

# Estimated hash table size of a row with a few fixed-width columns, excluding strings and arrays.
_ROW_BYTES = 64
# A broadcast is held as rows, as a hash table and serialized, all at once, and a plan can have several.
_HEAP_PER_BROADCAST_BYTE = 10


class Lookup(NamedTuple):
    """A materialized table and whether its estimated size is within the broadcast limit."""

    rows: DataFrame
    is_small: bool

    def hinted(self) -> DataFrame:
        """Return the table with a broadcast hint if it is small, or a sort-merge join hint otherwise."""
        return self.rows.hint("broadcast" if self.is_small else "merge")


def materialize_lookup(df: DataFrame, label: str) -> Lookup:
    """Materialize a lookup table and estimate its size in the same pass."""
    widths = [
        f"coalesce(octet_length({field.name}), 0)"
        for field in df.schema
        if field.dataType == StringType()
    ]
    widths += [
        f"8L * size({field.name})"
        for field in df.schema
        if isinstance(field.dataType, ArrayType)
    ]
    widths += [
        f"16L * size({field.name})"
        for field in df.schema
        if isinstance(field.dataType, MapType)
    ]
    fixed_width = max(_ROW_BYTES, 8 * len(df.columns))
    materialized, size_bytes = materialize_with_metric(
        df, label, f"sum({' + '.join([f'{fixed_width}L', *widths])})"
    )
    return Lookup(
        materialized, (size_bytes or 0) <= _get_broadcast_limit(df.sparkSession)
    )


def _get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast limit in bytes, capped by what the driver heap can hold."""
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return min(BROADCAST_LIMIT.value(spark), heap_bytes // _HEAP_PER_BROADCAST_BYTE)


def prepare_lookup_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize a reusable lookup table with a join hint. If it is large, AQE splits skewed partitions."""
    return materialize_lookup(df, label).hinted()


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table by broadcast if it is small enough, falling back to a salted join."""
    materialized, is_small = materialize_lookup(lookup, "lookup")
    return (
        facts.join(F.broadcast(materialized), list(keys), how)
        if is_small
        else salted_join(facts, materialized, keys, how)
    )


def _estimate_salt_counts(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Return an expression for the salt count of each row's key, estimated from a sample of ``facts``.

    Only the hashes of the most frequent keys are collected, ``_PARTS_PER_TASK`` per shuffle partition.
    This is sufficient: any lower-ranked key is only a small fraction of an average partition.
    """
    spark = facts.sparkSession
    max_buckets = _PARTS_PER_TASK * SHUFFLE_PARTITIONS.value(spark)
    rows_per_salt = ROWS_PER_SALT.value(spark)
    sampled_per_salt = min(_SAMPLE_ROWS_PER_SALT, rows_per_salt)
    # Hashes depend on the type, and the other side of the join may have a wider or narrower one.
    typed_keys = (
        f"try_cast({key} AS {dtype})" for key, dtype in facts.select(*keys).dtypes
    )
    key_hash = f"xxhash64({', '.join(typed_keys)})"
    sample = (
        facts.select(*keys).sample(sampled_per_salt / rows_per_salt, seed=0).dropna()
    )
    hot_keys = (
        sample.groupBy(F.expr(key_hash)).count().filter(f"count > {sampled_per_salt}")
    )

    hashes_by_salt_count = defaultdict(list)
    for hot_hash, count in (
        hot_keys.orderBy(F.desc("count")).limit(max_buckets).collect()
    ):
        num_salts = 2 ** math.ceil(
            math.log2(min(count / sampled_per_salt, max_buckets))
        )
        hashes_by_salt_count[num_salts].append(f"{hot_hash}L")
    salt_count = F.lit(1)
    for num_salts, hashes in hashes_by_salt_count.items():
        salt_count = F.when(
            F.expr(f"{key_hash} IN ({', '.join(hashes)})"), num_salts
        ).otherwise(salt_count)
    return salt_count


def _assign_salt(facts: DataFrame, salt_count: Column) -> Column:
    """Return a salt that is stable across task retries and spreads identical rows from different partitions."""
    hashable_cols = [
        facts[position]
        for position, field in enumerate(facts.schema)
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), salt_count)


class KeySalter:
    """Salts the hot keys of ``facts`` to distribute their rows across tasks.

    Each hot key gets a salt count proportional to its row count. ``spread`` assigns every fact row
    one of its key's salts and ``replicate`` copies each lookup row for all of them, so a join on
    ``join_keys`` returns exactly the same matches as a join on the unsalted keys.

    The constructor scans the keys of ``facts`` once. The estimates are then fixed, so both sides always
    agree on them; they affect partition balance, never the result.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str]):
        self.salt = f"{keys[0]}_salt"
        self.join_keys = [*keys, self.salt]
        self._salt_count = _estimate_salt_counts(facts, keys)

    def spread(self, facts: DataFrame) -> DataFrame:
        """Assign each fact row one of its key's salts."""
        return facts.withColumn(self.salt, _assign_salt(facts, self._salt_count))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once for every salt of its key."""
        return lookup.withColumn(
            self.salt, F.explode(F.sequence(F.lit(0), self._salt_count - 1))
        )


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``facts`` to avoid skew."""
    salter = KeySalter(facts, keys)
    # Without the hint, Spark might broadcast the facts based on their compressed size, defeating the salting.
    replicated_lookup = salter.replicate(lookup).hint("merge")
    return (
        salter.spread(facts)
        .join(replicated_lookup, salter.join_keys, how)
        .drop(salter.salt)
    )


def salted_join_with_counts(
    facts: DataFrame,
    lookup: DataFrame,
    key_counts: DataFrame,
    keys: Sequence[str],
    count_col: str,
) -> DataFrame:
    """Perform an inner ``salted_join`` using precomputed key counts instead of sampling ``facts``.

    ``count_col`` holds each key's number of fact rows, both in ``lookup`` and in the cheaper table
    ``key_counts``. The most frequent keys are broadcast, ``_PARTS_PER_TASK`` per shuffle partition.
    Fact rows with any other key get salt 0, which every lookup row has.
    """
    spark = facts.sparkSession
    salt_col = f"{keys[0]}_salt"
    salt_count_col = f"{keys[0]}_salts"
    max_buckets = _PARTS_PER_TASK * SHUFFLE_PARTITIONS.value(spark)
    salt_count = F.expr(
        f"int(least(ceil({count_col} / {ROWS_PER_SALT.value(spark)}), {max_buckets}))"
    )
    hot_keys = (
        key_counts.select(*keys, salt_count.alias(salt_count_col))
        .filter(f"{salt_count_col} > 1")
        .orderBy(F.desc(salt_count_col), *keys)
    )
    facts = facts.join(F.broadcast(hot_keys.limit(max_buckets)), list(keys), "left")
    salted_facts = facts.withColumn(
        salt_col, _assign_salt(facts, F.coalesce(salt_count_col, F.lit(1)))
    ).drop(salt_count_col)
    replicated_lookup = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1))
    ).drop(count_col)
    return salted_facts.join(replicated_lookup.hint("merge"), [*keys, salt_col]).drop(
        salt_col
    )
