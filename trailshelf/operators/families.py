"""Cluster stores with near-duplicate menus into families.

Two stores are linked if the Jaccard similarity of their sets of trails reaches a threshold, and a
family is a connected component of that graph. The result is exact, but few pairs are compared:

1. Stores with identical menus are deduplicated to one representative.
2. Only a store's rarest trails are used as blocking keys (the prefix and position filters of
   Xiao et al., 2008), so a trail that nearly every store has generates no candidates.
3. In hot blocks, each store is compared with one random hub store. This merges a large group of
   near-duplicates in a linear number of comparisons, and is repeated until progress stalls.
4. Large blocks of dissimilar stores are split recursively by their next common trail while that
   removes enough pairs, so candidates grow linearly with the rows rather than quadratically.
5. The remaining candidates are compared only if their stores are still in different families.

A comparison intersects two arrays of trail hashes. Very large menus are compared chunk by chunk.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailshelf.functions.text import TEXT_KEY, with_text_key
from trailshelf.operators.components import connected_components
from trailshelf.operators.joins import KeySalter, salted_join
from trailshelf.operators.stores import STORE_KEYS
from trailshelf.operators.trails import TRAIL_COLUMN, drop_empty_text
from trailshelf.sources.scratch import (
    create_empty_table,
    materialize,
    materialize_with_metric,
    release,
)

_HIGH, _LOW = TEXT_KEY

# Hub passes run while any block has more candidate pairs than this, and stop once a pass leaves
# more than this fraction of the pairs in hot blocks.
_IS_HOT_BLOCK = "pairs > 2000"
_STALL_RATIO = 0.9
# Stores are also blocked by menu size band, so that one huge menu cannot make a split too costly.
_SIZE_BAND_SQL = "floor(log(16, {} / 4))"
# Approximate maximum number of trails per menu chunk.
_CHUNK_TRAILS = 1024


def find_store_families(
    df: DataFrame, min_trails: int = 10, min_similarity: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return ``store_id, trails, family_id, family_size`` for every store with at least ``min_trails`` trails."""
    entries = with_text_key(
        drop_empty_text(df.filter("store_id IS NOT NULL")), TRAIL_COLUMN
    )
    entries = materialize(
        entries.select("store_id", *TEXT_KEY).distinct(), "menu-entries"
    )
    stores = _summarize_store_menus(entries, min_trails, min_similarity)
    shared_entries = _get_shared_entries(entries, stores)
    families = _cluster_representatives(shared_entries, min_similarity)

    members = salted_join(
        stores, families.toDF("original", "parent"), ["original"], "left"
    )
    members = members.selectExpr(
        "store_id", "trails", "coalesce(parent, original) AS family_id"
    )
    sizes = members.groupBy("family_id").agg(F.expr("count(*) AS family_size"))
    return salted_join(members, sizes, ["family_id"]).select(
        "store_id", "trails", "family_id", "family_size"
    )


def _summarize_store_menus(
    entries: DataFrame, min_trails: int, similarity: Fraction
) -> DataFrame:
    """Return each eligible store's menu size, parity bitmap and its menu's representative store (``original``).

    ``need`` is the minimum overlap: the number of trails it must share with its smallest possible match.
    """
    numerator, denominator = similarity.as_integer_ratio()
    min_match_size = (
        f"greatest({min_trails}, ceil(count(*) * {numerator} / {denominator}))"
    )
    menus = entries.groupBy("store_id").agg(
        F.expr("count(*) AS trails"),
        F.expr(
            f"ceil((count(*) + {min_match_size}) * {numerator} / {numerator + denominator}) AS need"
        ),
        F.expr(f"bit_xor(shiftleft(1L, int({_LOW} & 63))) AS parity"),
        *(F.expr(f"bit_xor({key}) AS {key}") for key in TEXT_KEY),
    )
    menus = materialize(menus.filter(f"trails >= {min_trails}"), "menus")
    representatives = menus.groupBy(*TEXT_KEY).agg(F.expr("min(store_id) AS original"))
    return materialize(
        salted_join(menus, representatives, TEXT_KEY).drop(*TEXT_KEY), "stores"
    )


def _get_shared_entries(entries: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the representatives' trails that occur in multiple stores, with a frequency bucket (``level``).

    Rare trails get low levels. Levels are deliberately coarse: there are under 100,000, so ordering
    a store's trails needs only a small window over its levels, however many trails it has.
    """
    level = F.expr(f"floor(8 * log2(count(*))) * 256 + ({_HIGH} & 255) AS level")
    levels = (
        entries.groupBy(*TEXT_KEY)
        .agg(level, F.expr("count(*) AS stores"))
        .filter("stores > 1")
        .drop("stores")
    )
    representatives = stores.filter("store_id = original").drop("original")
    return materialize(
        salted_join(
            salted_join(entries, representatives, STORE_KEYS), levels, TEXT_KEY
        ),
        "shared-entries",
    )


def _cluster_representatives(
    shared_entries: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return ``node, parent``, mapping each linked representative to the lowest store id in its family."""
    families = create_empty_table(
        shared_entries.sparkSession, "node bigint, parent bigint"
    )
    entries = _with_position_and_suffix_size(shared_entries)
    menus = _build_menu_chunks(shared_entries)
    members = _build_prefix_index(entries, similarity)
    prev_hot_pairs = math.inf
    for iteration in itertools.count():
        blocks, hot_pairs = materialize_with_metric(
            _summarize_blocks(members), "venues", f"sum(if({_IS_HOT_BLOCK}, pairs, 0))"
        )
        if not hot_pairs or hot_pairs > _STALL_RATIO * prev_hot_pairs:
            break
        links = _links(
            _generate_hub_candidates(members, blocks, iteration), menus, similarity
        )
        families = connected_components(families.union(links))
        prev_hot_pairs = hot_pairs
        relabeled = salted_join(
            members, families.toDF("family", "parent"), ["family"], "left"
        )
        relabeled = materialize(
            relabeled.withColumn("family", F.coalesce("parent", "family")).drop(
                "parent"
            ),
            "members",
        )
        release(members, blocks)
        members = relabeled
    candidates = _generate_remaining_candidates(members, blocks, entries)
    return connected_components(families.union(_links(candidates, menus, similarity)))


def _chunk_count_sql(trail_count: str) -> str:
    """Return SQL for the chunk count: a power of two, so each chunk maps to one chunk of any smaller menu."""
    return f"shiftleft(1L, int(ceil(log2(ceil({trail_count} / {_CHUNK_TRAILS})))))"


def _build_menu_chunks(shared_entries: DataFrame) -> DataFrame:
    """Return ``store_id, chunk, hashes``, bucketing by the low half of each trail key and collecting the high half."""
    chunks = shared_entries.groupBy(
        "store_id", F.expr(f"pmod({_LOW}, {_chunk_count_sql('trails')}) AS chunk")
    )
    return materialize(
        chunks.agg(F.expr(f"collect_list({_HIGH}) AS hashes")), "menu-chunks"
    )


def _with_position_and_suffix_size(shared_entries: DataFrame) -> DataFrame:
    """Add ``place``, a global trail sort key, and ``reach``, the store's trail count at or above that level."""
    suffix_sizes = (
        shared_entries.groupBy("store_id", "level")
        .count()
        .selectExpr(
            "store_id",
            "level",
            "sum(count) OVER (PARTITION BY store_id ORDER BY level DESC) AS reach",
        )
    )
    entries = shared_entries.join(suffix_sizes, ["store_id", "level"])
    return materialize(
        entries.withColumn("place", F.struct("level", *TEXT_KEY)).drop(
            "level", *TEXT_KEY
        ),
        "entries",
    )


def _build_prefix_index(entries: DataFrame, similarity: Fraction) -> DataFrame:
    """Index each ``store`` by its prefix: the trails that could be the rarest it shares with a match.

    Each store starts as its own ``family``. ``TEXT_KEY`` becomes the blocking key: a trail within a
    size band. ``store.reach`` is an upper bound on the overlap when this is the first common trail.
    """
    max_match_size = f"trails * {similarity.denominator} div {similarity.numerator}"
    bands = f"sequence({_SIZE_BAND_SQL.format('trails')}, {_SIZE_BAND_SQL.format(max_match_size)})"
    prefixes = (
        entries.filter("reach >= need")
        .withColumn("band", F.expr(f"explode({bands})"))
        .selectExpr(
            *(f"xxhash64(place.{key}, band) AS {key}" for key in TEXT_KEY),
            "place",
            "struct(store_id, trails, need, reach, parity) AS store",
            "store_id AS family",
        )
    )
    return materialize(prefixes, "prefixes")


def _summarize_blocks(members: DataFrame, *carried: str) -> DataFrame:
    """Summarize multi-family blocks: ``largest`` family, cross-family ``pairs``, total trails and minimum overlap."""
    return (
        members.groupBy(*TEXT_KEY, *carried, "family")
        .agg(
            F.expr("count(*) AS stores"),
            F.expr("sum(store.trails) AS trails"),
            F.expr("min(store.need) AS need"),
        )
        .groupBy(*TEXT_KEY, *carried)
        .agg(
            F.expr("max(struct(stores, family)).family AS largest"),
            F.expr("(pow(sum(stores), 2) - sum(pow(stores, 2))) / 2 AS pairs"),
            F.expr("sum(trails) AS all_trails"),
            F.expr("min(need) AS least_need"),
        )
        .filter("pairs > 0")
    )


def _generate_remaining_candidates(
    members: DataFrame, blocks: DataFrame, entries: DataFrame, depth: int = 1
) -> DataFrame:
    """Return the cross-family ``store, other`` candidates from blocks keyed by ``depth`` common trails.

    A split is attempted if a block has more pairs than the rows the split would read, and if ``depth``
    trails are too few to link any of its stores. The split is kept if it more than halves the pairs.
    """
    oversized = blocks.filter(f"pairs > all_trails AND least_need > {depth}")
    if oversized.isEmpty():
        return _generate_cross_family_candidates(members, blocks)
    sub_members = _split_blocks(
        salted_join(members, oversized, TEXT_KEY, "left_semi"), entries, depth
    )
    sub_blocks = materialize(_summarize_blocks(sub_members, "origin"), "venues")
    remaining_pairs = sub_blocks.groupBy("origin").agg(
        F.expr("sum(pairs) AS pairs_left")
    )
    splits = oversized.withColumn("origin", F.struct(*TEXT_KEY)).join(
        remaining_pairs, "origin", "left"
    )
    splits = materialize(
        splits.filter("2 * coalesce(pairs_left, 0) < pairs"), "split-venues"
    )
    sub_candidates = _generate_remaining_candidates(
        sub_members, sub_blocks.join(splits, "origin", "left_semi"), entries, depth + 1
    )
    return _generate_cross_family_candidates(
        members, blocks.join(splits, list(TEXT_KEY), "left_anti")
    ).union(sub_candidates)


def _split_blocks(members: DataFrame, entries: DataFrame, depth: int) -> DataFrame:
    """Assign members to a sub-block for each later trail that could be the next they share with a match."""
    next_entries = entries.selectExpr(
        "store_id", "place AS next_place", f"{depth} + reach AS reach"
    )
    sub_members = (
        salted_join(
            next_entries,
            members.withColumn("store_id", F.col("store.store_id")),
            STORE_KEYS,
        )
        .filter("next_place > place AND reach >= store.need")
        .select(
            *(
                F.expr(f"xxhash64({key}, next_place.{key}) AS {key}")
                for key in TEXT_KEY
            ),
            F.struct(*TEXT_KEY).alias("origin"),
            F.expr("next_place AS place"),
            F.col("store").withField("reach", F.col("reach")).alias("store"),
            "family",
        )
    )
    return materialize(sub_members, "members")


def _generate_hub_candidates(
    members: DataFrame, blocks: DataFrame, seed: int
) -> DataFrame:
    """Pair every store in a hot block with that block's randomly chosen hub store (``other``)."""
    hot_members = salted_join(
        members, blocks.filter(_IS_HOT_BLOCK), TEXT_KEY, "left_semi"
    )
    random_key = f"xxhash64(store.store_id, {_HIGH}, {seed})"
    hubs = hot_members.groupBy(*TEXT_KEY).agg(
        F.expr(f"min(struct({random_key}, store)).store AS other")
    )
    return salted_join(members, hubs, TEXT_KEY)


def _generate_cross_family_candidates(
    members: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Pair stores that share a block but belong to different families.

    One side of the join excludes the block's largest family, so pairs within it are never generated.
    """
    minority_members = salted_join(members, blocks, TEXT_KEY).filter(
        "family != largest"
    )
    minority_members = minority_members.selectExpr(
        *TEXT_KEY, "largest", "store AS other", "family AS other_family"
    )
    candidates = salted_join(members, minority_members, TEXT_KEY).filter(
        "family = largest OR family < other_family"
    )
    return candidates.select("store", "other")


def _links(meetings: DataFrame, menus: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the store ids of the ``store, other`` candidates that meet the similarity threshold.

    Each trail flips one of a menu's 64 parity bits, so two menus differ in at least as many trails
    as bits (Sandes et al., 2020). The exact overlap is computed only for pairs that pass the filters.
    """

    def meets_threshold_sql(overlap: str) -> str:
        return f"({overlap}) * {similarity.numerator + similarity.denominator} >= both_sizes * {similarity.numerator}"

    candidates = (
        meetings.selectExpr(
            "*",
            "store.trails + other.trails AS both_sizes",
            "(store.trails, store.store_id) < (other.trails, other.store_id) AS is_smaller",
        )
        .filter("store.store_id != other.store_id")
        .filter(meets_threshold_sql("least(store.reach, other.reach)"))
        .filter(
            meets_threshold_sql(
                "(both_sizes - bit_count(store.parity ^ other.parity)) div 2"
            )
        )
        .selectExpr(
            "if(is_smaller, store.store_id, other.store_id) AS store_id",
            "if(is_smaller, other.store_id, store.store_id) AS larger_id",
            "both_sizes",
            f"{_chunk_count_sql('least(store.trails, other.trails)')} AS chunks",
            f"{_chunk_count_sql('greatest(store.trails, other.trails)')} AS larger_chunks",
        )
        .distinct()
    )
    return (
        _count_common_trails(candidates, menus)
        .filter(meets_threshold_sql("common"))
        .select("store_id", "larger_id")
    )


def _count_common_trails(candidates: DataFrame, menus: DataFrame) -> DataFrame:
    """Return ``store_id, larger_id, both_sizes`` and each pair's number of shared trails (``common``)."""
    pair_cols = ["store_id", "larger_id", "both_sizes"]
    smaller_keys = ["store_id", "chunk"]
    larger_keys = ["larger_id", "part"]
    chunk_pairs = candidates.selectExpr(
        "*", "explode(sequence(0, larger_chunks - 1)) AS part"
    )
    chunk_pairs = materialize(
        chunk_pairs.selectExpr(*pair_cols, "part", "part % chunks AS chunk"),
        "candidates",
    )
    salter = KeySalter(chunk_pairs, larger_keys)
    return (
        salter.spread(salted_join(chunk_pairs, menus, smaller_keys))
        .join(
            salter.replicate(menus.toDF(*larger_keys, "larger_hashes")).hint("merge"),
            salter.join_keys,
        )
        .groupBy(*pair_cols)
        .agg(F.expr("sum(size(array_intersect(hashes, larger_hashes))) AS common"))
    )
