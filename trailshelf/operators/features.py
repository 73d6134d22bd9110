"""Text features: stems, pairs of stems at any distance, and counts of vocabulary features.

Pairs are never enumerated by position. A text is first reduced to a bag of distinct stems
with counts; stems seen ``a`` and ``b`` times then pair ``a * b`` times, and a stem pairs with
itself ``a * (a - 1) / 2`` times.

Throughout this module, ``keys`` are the columns that identify a text. Input that is already
partitioned by them is not shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailshelf.functions.text import TEXT_KEY, with_text_key
from trailshelf.operators.joins import prepare_lookup_table, materialize_lookup
from trailshelf.operators.lexicon import Lexicon
from trailshelf.operators.spreading import (
    PartitionStrategy,
    repartition_and_aggregate,
    repartition_texts,
)

# A text with more pairs than this is split across several tasks.
_PAIRS_PER_STRIPE = 50_000


class FeatureIndex(NamedTuple):
    """A materialized ``index_features`` table, whether it is broadcast, and its maximum ``aliases`` length."""

    rows: DataFrame
    is_small: bool
    most_aliases: int


def aggregate_duplicate_texts(
    df: DataFrame,
    text_col: str,
    group_cols: Sequence[str] = (),
    totals: Sequence[Column] = (),
    spread: PartitionStrategy = None,
) -> DataFrame:
    """Deduplicate texts within each group, returning ``TEXT_KEY, group_cols, totals, text_col``.

    Duplicates are partially aggregated before the shuffle and the text is part of the key, so neither
    a very common text nor a very large group causes skew. With ``spread``, the result is repartitioned
    for scoring. Range partitioning precedes the aggregation, because sampling its bounds reads the input twice.

    The values pass through a generator to prevent column pruning. Plan branches that use different
    columns therefore stay identical up to this point, and reuse one scan and one shuffle.
    """
    keyed = with_text_key(df, text_col)
    keys = [*TEXT_KEY, *group_cols]
    agg_struct = F.struct(*totals, F.first(text_col).alias(text_col)).alias("merged")
    if spread == "range":
        aggregated = repartition_and_aggregate(
            keyed, [*group_cols, *TEXT_KEY], [agg_struct], spread
        )
    else:
        aggregated = repartition_texts(
            keyed.groupBy(*keys).agg(agg_struct), [*group_cols, *TEXT_KEY], spread
        )
    return aggregated.select(*keys, F.expr("inline(array(merged))"))


def build_stem_bags(stems: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``keys, stem`` rows into each text's sorted distinct ``stems`` and their ``counts``."""
    run_starts = """
        filter(sequence(0, size(sorted)),
               position -> position = 0 OR NOT get(sorted, position) <=> get(sorted, position - 1))
    """
    run_lengths = "transform(stems, (stem, position) -> bigint(starts[position + 1] - starts[position]))"
    return (
        stems.groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(stem)) AS sorted"))
        .selectExpr("*", "array_distinct(sorted) AS stems")
        .selectExpr(
            "*", f"if(size(stems) < size(sorted), {run_starts}, NULL) AS starts"
        )
        .select(
            *keys,
            "stems",
            F.expr(
                f"if(starts IS NULL, array_repeat(1L, size(stems)), {run_lengths}) AS counts"
            ),
        )
    )


def _pair_count_sql(first: str, second: str) -> str:
    """Return SQL for the pair count of the stems at two positions in a bag."""
    return f"if({first} = {second}, counts[{first}] * (counts[{first}] - 1) div 2, counts[{first}] * counts[{second}])"


def generate_features(
    bags: DataFrame, keys: Sequence[str], with_stems: bool = False
) -> DataFrame:
    """Return ``keys, feature, occurrences`` for every pair in each bag and, optionally, every single stem.

    A pair is named ``smaller_larger``. Stems can contain ``_``, so counts for the same name are summed.
    A long text is split into stripes by the first part of the feature name, so identical names go
    to the same task. Only bags are shuffled, into a fixed number of partitions, because their size
    is a poor estimate of how many pairs they produce.
    """
    second_positions = f"sequence(first_at - {int(with_stems)}, size(stems) - 1)"
    num_partitions = int(bags.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        bags.selectExpr(
            "*", f"ceil(pow(size(stems), 2) / {2 * _PAIRS_PER_STRIPE}) AS stripes"
        )
        .filter("stripes > 0")
        .selectExpr("*", "explode(sequence(0, stripes - 1)) AS stripe")
        .repartition(num_partitions, *keys, "stripe")
        .selectExpr("*", "posexplode(stems) AS (first_at, stem)")
        .filter("pmod(hash(substring_index(stem, '_', 1)), stripes) = stripe")
        .selectExpr("*", f"explode({second_positions}) AS second_at")
        .select(
            *keys,
            "stripe",
            F.expr(
                "if(second_at < first_at, stem, concat(stem, '_', stems[second_at])) AS feature"
            ),
            F.expr(
                f"if(second_at < first_at, counts[first_at], {_pair_count_sql('first_at', 'second_at')}) AS times"
            ),
        )
        .filter("times > 0")
        .groupBy(*keys, "stripe", "feature")
        .agg(F.expr("sum(times) AS occurrences"))
        .drop("stripe")
    )


def extract_pair_features(
    texts: DataFrame, text_col: str, keys: Sequence[str], lexicon: Lexicon
) -> DataFrame:
    """Return ``keys, pair, occurrences`` for every unordered pair of stems, independent of any vocabulary."""
    bags = build_stem_bags(lexicon.stems(texts, text_col, keys), keys)
    return generate_features(bags, keys).withColumnRenamed("feature", "pair")


def find_frequent_features(
    texts: DataFrame,
    text_col: str,
    lexicon: Lexicon,
    min_rows: int,
    with_stems: bool = True,
) -> DataFrame:
    """Return ``feature, row_count`` for the pairs, and optionally stems, found in at least ``min_rows`` rows.

    ``texts`` holds distinct texts with their ``TEXT_KEY`` and ``row_count``. A feature's row count
    cannot exceed the occurrence count of any of its ``_``-separated parts, so stems with an infrequent
    part are pruned before pairing.
    """
    keys = [*TEXT_KEY, "row_count"]
    flagged_parts = (
        lexicon.stems(texts, text_col, keys)
        .groupBy("stem")
        .agg(F.expr("sum(row_count) AS row_count"))
        .selectExpr("row_count", "explode(split(stem, '_')) AS part")
        .groupBy("part")
        .agg(F.expr(f"sum(row_count) >= {min_rows} AS is_common"))
    )
    frequent_forms = (
        lexicon.forms.selectExpr("form", "lemma", "explode(split(lemma, '_')) AS part")
        .join(flagged_parts, "part")
        .groupBy("form", "lemma")
        .agg(F.expr("bool_and(is_common) AS is_common"))
        .filter("is_common")
        .drop("is_common")
    )
    bags = build_stem_bags(
        Lexicon(prepare_lookup_table(frequent_forms, "common-forms")).stems(
            texts, text_col, keys
        ),
        keys,
    )
    counts = (
        generate_features(bags, keys, with_stems)
        .groupBy("feature")
        .agg(F.expr("sum(row_count) AS row_count"))
    )
    return counts.filter(f"row_count >= {min_rows}")


def l2_normalize(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``unit_value``: the ``occurrences`` scaled so that each text's vector has unit L2 norm."""
    squared_norm = F.expr("sum(double(occurrences) * occurrences)").over(
        Window.partitionBy(*keys)
    )
    return counts.withColumn("unit_value", F.col("occurrences") / F.sqrt(squared_norm))


def _decompose_features(vocabulary: DataFrame, lexicon: Lexicon | None) -> DataFrame:
    """Return ``feature_idx, head, tail`` for each decomposition of a feature into one or two stems.

    If a ``lexicon`` is given, any stem containing ``_`` must be one of its lemmas.
    """
    decompositions = (
        vocabulary.selectExpr(
            "feature", "feature_idx", "size(split(feature, '_')) AS parts"
        )
        .selectExpr("*", "explode(sequence(1, parts)) AS cut")
        .selectExpr(
            "feature_idx",
            "substring_index(feature, '_', cut) AS head",
            "if(cut < parts, substring_index(feature, '_', cut - parts), NULL) AS tail",
        )
        .filter("tail IS NULL OR head <= tail")
    )
    if lexicon is not None:
        compounds = lexicon.forms.filter("contains(lemma, '_')").select("lemma")
        for stem_col in ("head", "tail"):
            decompositions = decompositions.filter(
                F.expr(f"contains({stem_col}, '_') IS NOT TRUE")
                | F.col(stem_col).isin(compounds)
            )
    return decompositions


def index_features(
    vocabulary: DataFrame, lexicon: Lexicon | None = None
) -> FeatureIndex:
    """Build the lookup table ``stem, partner, feature_idx, aliases, spelling_at`` from ``feature, feature_idx``.

    A single stem has a null partner. A pair is indexed by whichever of its stems has fewer
    features, so no stem has more than about ``sqrt(2 * vocabulary size)`` entries, even if it
    pairs with every other stem. Stems are stored as 64-bit hashes, which compare much faster.

    ``aliases`` are the feature's other decompositions, of which the first ``spelling_at`` precede this one.
    Few features have aliases once decompositions are restricted to the stems in ``lexicon``.
    """
    both_orderings = "array_distinct(array(struct(head AS stem, tail AS partner), struct(tail AS stem, head AS partner)))"
    index_entries = (
        _decompose_features(vocabulary, lexicon)
        .selectExpr("feature_idx", "head", f"inline({both_orderings})")
        .filter("stem IS NOT NULL")
        .selectExpr(
            "feature_idx",
            "xxhash64(head) AS spelling",
            "count(*) OVER (PARTITION BY stem) AS degree",
            "xxhash64(stem) AS stem_hash",
            "nvl2(partner, xxhash64(partner), NULL) AS partner",
        )
        .repartition("feature_idx")
        .groupBy("feature_idx", "spelling")
        .agg(F.expr("min(struct(degree, stem_hash AS stem, partner)) AS rarer"))
        .groupBy("feature_idx")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rarer.stem, rarer.partner))) AS spellings"
            )
        )
        .selectExpr("*", "posexplode(spellings) AS (spelling_at, own)")
        .withColumn(
            "aliases",
            F.expr("filter(spellings, (other, other_at) -> other_at != spelling_at)"),
        )
        .select("own.*", "feature_idx", "aliases", "spelling_at")
    )
    index = materialize_lookup(index_entries.sortWithinPartitions("stem"), "features")
    return FeatureIndex(
        index.hinted(),
        index.is_small,
        index.rows.selectExpr("max(size(aliases))").first()[0] or 0,
    )


def count_features(
    stems: DataFrame, keys: Sequence[str], index: FeatureIndex, keep_all: bool = False
) -> DataFrame:
    """Return ``keys, feature_idx, occurrences`` for each vocabulary feature that a text's stems match.

    Only pairs in the vocabulary are checked. With ``keep_all``, every text also gets a row with
    a null feature, so texts without features are preserved.
    """
    bags = build_stem_bags(
        stems.withColumn("stem", F.expr("nvl2(stem, xxhash64(stem), NULL)")), keys
    )
    match_fn = _match_by_broadcast if index.is_small else _match_by_joins
    return match_fn(bags, keys, index, keep_all)


def _match_by_joins(
    bags: DataFrame, keys: Sequence[str], index: FeatureIndex, keep_all: bool
) -> DataFrame:
    """Match against an index too large to broadcast by joining on single stems, then on their partners.

    Whole bags are never shuffled by stem, so shuffle size is linear in text length rather than quadratic.
    """
    # Keys can be null. Wrapping them in a struct makes the join null-safe.
    entries = bags.select(
        F.struct(*keys).alias("owner"),
        F.expr("inline(arrays_zip(stems, counts)) AS (stem, count)"),
    )
    partners = entries.toDF("owner", "partner", "partner_count").hint("merge")
    single_stem_count = "CASE WHEN partner IS NULL THEN count WHEN partner = stem THEN count * (count - 1) div 2 END"
    matches = (
        entries.join(index.rows, "stem")
        .join(partners, ["owner", "partner"], "left")
        .selectExpr(
            "owner.*",
            "feature_idx",
            f"coalesce({single_stem_count}, count * partner_count) AS times",
        )
        .filter("times > 0")
    )
    if keep_all:
        matches = matches.unionByName(bags.select(*keys), allowMissingColumns=True)
    return matches.groupBy(*keys, "feature_idx").agg(
        F.expr("sum(times) AS occurrences")
    )


def _occurrence_count_sql(decomposition: str) -> str:
    """Return SQL that counts occurrences of a ``stem, partner`` struct in a bag, or 0 if the struct is null."""
    stem = f"{decomposition}.stem"
    partner = f"{decomposition}.partner"
    stem_count, partner_count = (
        f"coalesce(get(counts, int(array_position(stems, {field})) - 1), 0)"
        for field in (stem, partner)
    )
    self_pair_case = (
        f"WHEN {partner} = {stem} THEN {stem_count} * ({stem_count} - 1) div 2"
    )
    return f"CASE WHEN {partner} IS NULL THEN {stem_count} {self_pair_case} ELSE {stem_count} * {partner_count} END"


def _match_by_broadcast(
    bags: DataFrame, keys: Sequence[str], index: FeatureIndex, keep_all: bool
) -> DataFrame:
    """Match against a broadcast index without a shuffle by looking up each stem's partners in its own bag.

    A feature's first matching decomposition also counts the later ones. Each output row is therefore
    final, and a task need not buffer the features of all its texts to aggregate them.
    """
    probes = "concat(stems, array(NULL))" if keep_all else "stems"
    # A 64-bit Bloom filter, one bit per stem, rules out most absent partners without scanning the bag.
    stem_bits = "aggregate(stems, 0L, (bits, stem) -> bits | shiftleft(1L, int(stem & 63))) AS stem_bits"
    in_bag = (
        "getbit(stem_bits, int(partner & 63)) = 1 AND array_contains(stems, partner)"
    )
    is_present = (
        f"partner IS NULL OR {in_bag} AND (partner != stem OR counts[stem_at] > 1)"
    )
    match_count = f"if(partner IS NULL, get(counts, stem_at), {_pair_count_sql('stem_at', 'partner_at')})"
    alias_counts = [
        _occurrence_count_sql(f"get(aliases, {i})") for i in range(index.most_aliases)
    ]
    is_duplicate = " OR ".join(
        [
            "false",
            *(
                f"spelling_at > {i} AND {count} > 0"
                for i, count in enumerate(alias_counts)
            ),
        ]
    )
    return (
        bags.selectExpr("*", stem_bits)
        .selectExpr("*", f"posexplode_outer({probes}) AS (stem_at, stem)")
        .join(index.rows, "stem", "left" if keep_all else "inner")
        .filter(
            f"stem IS NULL OR feature_idx IS NOT NULL AND ({is_present}) AND NOT ({is_duplicate})"
        )
        .selectExpr("*", "int(array_position(stems, partner)) - 1 AS partner_at")
        .selectExpr(
            *keys,
            "feature_idx",
            f"{' + '.join([match_count, *alias_counts])} AS occurrences",
        )
    )
