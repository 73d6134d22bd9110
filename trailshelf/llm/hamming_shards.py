"""Shard 64-bit fingerprints so that every pair within a Hamming radius shares at least one shard.

Two fingerprints that differ in at most ``radius`` bits match on at least one of any ``radius + 1``
disjoint bit groups, so each fingerprint is assigned to one shard per group. A large cluster of near
duplicates matches on most bits and would skew a single shard. The same argument holds within that
shard, so it is split again, with its highest-variance bits spread evenly across the new groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailshelf.llm.expressions import let
from trailshelf.operators.joins import join_lookup
from trailshelf.sources.scratch import materialize, materialize_with_metric

# Maximum rows per task, as a multiple of the target shard size.
_OVERSIZE_FACTOR = 4
# At radius 2, a split reduces a shard of n fingerprints to about n^(2/3), so a few rounds suffice for any cluster.
_MAX_FURTHER_DEALS = 4


def _bit_masks_sql(bit_groups: str) -> str:
    """Build SQL that converts each array of bit positions in ``bit_groups`` to a bitmask."""
    return f"transform({bit_groups}, bits -> aggregate(bits, 0L, (mask, bit) -> mask | shiftleft(1L, bit)))"


def _assign_subshards(df: DataFrame, target_rows: int) -> DataFrame:
    """Return one ``fingerprint, shard`` row per input row and mask in ``masks``.

    The input ``shard`` and ``size`` columns hold the parent shard's id and row count. A hash collision
    between two shard ids is harmless: their fingerprints are simply compared together.
    """
    bucket_sql = (
        f"pmod(xxhash64(shard, fingerprint & mask), ceil(size / {target_rows}))"
    )
    shards_sql = f"transform(masks, mask -> xxhash64(shard, mask, {bucket_sql}))"
    return df.selectExpr("fingerprint", f"explode({shards_sql}) AS shard")


def _find_oversized_shards(
    sharded: DataFrame, target_rows: int
) -> tuple[DataFrame, int]:
    """Return ``shard, parts`` for shards too large for one task, and the maximum ``parts`` (1 if there are none)."""
    sizes = sharded.groupBy("shard").agg(
        F.expr(f"int(ceil(count(*) / {_OVERSIZE_FACTOR * target_rows})) AS parts")
    )
    return materialize_with_metric(
        sizes.filter("parts > 1"), "crowded-shards", "coalesce(max(parts), 1)"
    )


def _plan_shard_splits(df: DataFrame, radius: int) -> DataFrame:
    """Return ``shard, size, masks`` for shards where another split is expected to at least halve row replication."""
    bit_counts = F.array(
        *(F.sum(F.getbit("fingerprint", F.lit(bit))) for bit in range(64))
    )
    shard_stats = df.groupBy("shard", "parts").agg(
        F.count("*").alias("size"), bit_counts.alias("ones")
    )
    # A bit's agreement is the probability that two fingerprints in the shard match on that bit.
    bit_stats_sql = (
        "named_struct('agreement', pow(n / size, 2) + pow(1 - n / size, 2), 'bit', bit)"
    )
    groups_sql = let(
        f"transform(sequence(0, {radius}), turn -> filter(ranked, (entry, place) -> place % {radius + 1} = turn))",
        ranked=f"sort_array(transform(ones, (n, bit) -> {bit_stats_sql}))",
    )
    expected_parts_sql = "aggregate(entries.agreement, double(parts), (share, agreement) -> share * agreement)"
    replication_sql = f"aggregate(groups, 0d, (total, entries) -> total + greatest(1d, {expected_parts_sql}))"
    to_split = shard_stats.withColumn("groups", F.expr(groups_sql)).filter(
        f"2 * {replication_sql} <= parts"
    )
    return to_split.selectExpr(
        "shard",
        "size",
        f"{_bit_masks_sql('transform(groups, entries -> entries.bit)')} AS masks",
    )


def shard_fingerprints(
    fingerprints: DataFrame, radius: int, target_rows: int
) -> DataFrame:
    """Assign each distinct ``fingerprint`` to shards of about ``target_rows`` rows.

    Returns one ``fingerprint, shard, parts`` row per assignment. ``parts`` is 1 unless the shard is
    still too large for one task, in which case it is the number of parts to split it into.
    """
    distinct, count = materialize_with_metric(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    masks_sql = _bit_masks_sql(
        f"transform(sequence(0, {radius}), turn -> sequence(turn, 63, {radius + 1}))"
    )
    sharded = _assign_subshards(
        distinct.selectExpr(
            "*", "0L AS shard", f"{count}L AS size", f"{masks_sql} AS masks"
        ),
        target_rows,
    )
    finalized: list[DataFrame] = []
    while True:
        oversized, max_parts = _find_oversized_shards(sharded, target_rows)
        with_parts = join_lookup(sharded, oversized, ["shard"], "left").fillna(
            {"parts": 1}
        )
        min_parts_to_split = 2 * (radius + 1)
        if max_parts < min_parts_to_split or len(finalized) == _MAX_FURTHER_DEALS:
            break
        splits = _plan_shard_splits(
            with_parts.filter(f"parts >= {min_parts_to_split}"), radius
        )
        splits, split_count = materialize_with_metric(splits, "further-deals")
        if not split_count:
            break
        planned = join_lookup(with_parts, splits, ["shard"], "left")
        finalized.append(planned.filter("masks IS NULL").select(with_parts.columns))
        sharded = materialize(
            _assign_subshards(planned.filter("masks IS NOT NULL"), target_rows),
            "dealt-fingerprints",
        )
    return reduce(DataFrame.union, finalized, with_parts)
