"""Text scoring with a one-vs-rest logistic regression model, implemented as joins and aggregations.

Scoring adds these columns:

``density``        the fraction of the vocabulary that occurs in the text; 0 means featureless
``margins``        per class, the intercept plus the dot product of the weights and L2-normalized feature counts
``probabilities``  per class, the sigmoid of the margin, normalized to sum to 1 across classes
``class_idx``      the most probable class, with ties broken by lowest index
``confidence``     the probability of the predicted class
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailshelf.concurrency import run_in_parallel
from trailshelf.functions.text import TEXT_KEY, with_text_key
from trailshelf.functions.vectors import (
    as_shares,
    index_of_max,
    largest_share,
    sum_by_index,
    vector_sum,
)
from trailshelf.operators.features import (
    count_features,
    index_features,
    l2_normalize,
    aggregate_duplicate_texts,
)
from trailshelf.operators.joins import salted_join_with_counts, prepare_lookup_table
from trailshelf.operators.lexicon import Lexicon
from trailshelf.operators.spreading import PartitionStrategy, repartition_texts
from trailshelf.sources.dictionary import build_english_suffix_rules, read_dictionary
from trailshelf.sources.model_files import Model, read_model

FeaturelessPolicy = Literal["keep", "drop", "prior"]
"""How to handle a text with no vocabulary features.

``keep`` scores it from the intercepts with density 0, and ``prior`` does the same with the density of
one feature. ``drop`` filters it out. The last two feed aggregations, so they fail the job if all of a
text's sigmoids underflow, whereas ``keep`` returns null probabilities.
"""

_UNDERFLOW_ERROR_SQL = (
    "raise_error('Every class has probability 0 for some text; the model is unusable')"
)
_DUPLICATE_COUNT_COLUMN = "text_key_copies"

# Weights are stored and summed in blocks of this many classes. A feature's empty blocks are omitted.
CLASSES_PER_BLOCK = 32


class Classifier:
    """A model and a lexicon, prepared once and reused across scoring jobs.

    The ``score_*`` methods compute the same scores and differ in the grain of their output.
    """

    def __init__(self, model: Model, lexicon: Lexicon):
        self.model = model
        self.lexicon = lexicon
        self._block_width = min(model.class_count, CLASSES_PER_BLOCK)
        self._feature_index, self._weight_blocks = run_in_parallel(
            model.spark,
            lambda: index_features(model.vocabulary, lexicon),
            self._store_weights,
        )

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        model_path: str,
        dictionary_dir: str,
        suffix_rules: DataFrame | None = None,
    ) -> Classifier:
        """Load a classifier from a model file and a dictionary directory. Suffix rules default to English."""
        rules = (
            build_english_suffix_rules(spark) if suffix_rules is None else suffix_rules
        )
        lines = read_dictionary(spark, dictionary_dir)
        return cls(
            *run_in_parallel(
                spark,
                lambda: read_model(spark, model_path),
                lambda: Lexicon.build(lines, rules),
            )
        )

    @property
    def fingerprint(self) -> str:
        """A short hash that changes whenever the model, the dictionary or the rules change."""
        return hashlib.sha256(
            f"{self.model.fingerprint}:{self.lexicon.fingerprint}".encode()
        ).hexdigest()[:24]

    @property
    def stored_tables(self) -> list[DataFrame]:
        """The scratch tables read during scoring."""
        return [
            *self.lexicon.stored_tables,
            self._feature_index.rows,
            self._weight_blocks,
        ]

    @cached_property
    def feature_names(self) -> DataFrame:
        """The ``feature, feature_idx`` lookup table, prepared for joins."""
        return prepare_lookup_table(self.model.vocabulary, "vocabulary")

    def term_frequencies(
        self,
        df: DataFrame,
        text_col: str,
        keys: Sequence[str],
        keep_all: bool = False,
        spread: PartitionStrategy = "hash",
    ) -> DataFrame:
        """Return ``keys, feature_idx, occurrences`` for each vocabulary feature in each text.

        Pass ``spread=None`` if the input has already been repartitioned.
        """
        stems = self.lexicon.stems(repartition_texts(df, keys, spread), text_col, keys)
        return count_features(stems, keys, self._feature_index, keep_all)

    def vectorize(self, df: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
        """Return each text's sparse unit vector as ``keys, feature_idx, feature, occurrences, unit_value`` rows."""
        vectors = l2_normalize(self.term_frequencies(df, text_col, keys), keys)
        named_vectors = vectors.join(self.feature_names, "feature_idx")
        return named_vectors.select(
            *keys, "feature_idx", "feature", "occurrences", "unit_value"
        )

    def with_weight(self, features: DataFrame) -> DataFrame:
        """Add the model ``weight`` to each ``feature_idx, class_idx`` row. Zero-weight rows may be dropped."""
        blocks = features.withColumn(
            "block", F.expr(f"class_idx div {self._block_width}")
        )
        weighted = blocks.join(self._weight_blocks, ["feature_idx", "block"])
        return weighted.select(
            *features.columns,
            F.expr(f"weights[class_idx % {self._block_width}] AS weight"),
        )

    def score_by_key(
        self,
        df: DataFrame,
        text_col: str,
        keys: Sequence[str],
        featureless: FeaturelessPolicy = "keep",
        spread: PartitionStrategy = "hash",
    ) -> DataFrame:
        """Return ``keys`` and the scores for every row. ``keys`` must uniquely identify a row."""
        if featureless not in ("keep", "drop", "prior"):
            raise ValueError(
                f"featureless must be 'keep', 'drop' or 'prior', not {featureless!r}"
            )
        term_counts = self.term_frequencies(
            df, text_col, keys, keep_all=featureless != "drop", spread=spread
        )
        num_features_sql = "greatest(found, 1)" if featureless == "prior" else "found"
        underflow_sql = "NULL" if featureless == "keep" else _UNDERFLOW_ERROR_SQL
        score_funcs = {
            "probabilities": as_shares,
            "class_idx": index_of_max,
            "confidence": largest_share,
        }
        return (
            self._margins(term_counts, keys)
            .selectExpr(
                *keys,
                f"{num_features_sql} / {self.model.feature_count}d AS density",
                "margins",
            )
            .withColumn(
                "sigmoids",
                F.expr("transform(margins, margin -> 1 / (1 + exp(-margin)))"),
            )
            .withColumns(
                {
                    name: func("sigmoids", underflow_sql)
                    for name, func in score_funcs.items()
                }
            )
            .drop("sigmoids")
        )

    def score_totals(
        self,
        df: DataFrame,
        text_col: str,
        group_cols: Sequence[str] = (),
        totals: Sequence[Column] = (),
        featureless: FeaturelessPolicy = "keep",
        spread: PartitionStrategy = "range",
    ) -> DataFrame:
        """Return ``TEXT_KEY, group_cols, totals`` and the scores for each distinct text in each group.

        Use this ahead of an aggregation: it takes one scan and one shuffle regardless of skew. Large inputs
        are split into more tasks, by range partitioning on the groups or, without groups, by hash
        partitioning in a second shuffle.
        """
        deduplicated = aggregate_duplicate_texts(
            df,
            text_col,
            group_cols,
            totals,
            spread="hash" if spread and not group_cols else spread,
        )
        return self.score_by_key(
            deduplicated,
            text_col,
            deduplicated.drop(text_col).columns,
            featureless,
            spread=None,
        )

    def score_distinct(
        self,
        df: DataFrame,
        text_col: str,
        group_cols: Sequence[str] = (),
        totals: Sequence[Column] = (),
        featureless: FeaturelessPolicy = "keep",
    ) -> DataFrame:
        """Like ``score_totals``, with the text column joined back one-to-one. ``group_cols`` must not contain nulls."""
        deduplicated = aggregate_duplicate_texts(
            df, text_col, group_cols, totals, spread="hash"
        )
        keys = [*TEXT_KEY, *group_cols]
        return deduplicated.join(
            self.score_by_key(
                deduplicated, text_col, keys, featureless, spread=None
            ).hint("merge"),
            keys,
        )

    def score_rows(
        self, df: DataFrame, text_col: str, featureless: FeaturelessPolicy = "keep"
    ) -> DataFrame:
        """Add scores to every row, including duplicates. Each distinct text is scored once."""
        deduplicated = aggregate_duplicate_texts(
            df, text_col, totals=[F.expr(f"count(*) AS {_DUPLICATE_COUNT_COLUMN}")]
        )
        scores = self.score_by_key(
            deduplicated, text_col, [*TEXT_KEY, _DUPLICATE_COUNT_COLUMN], featureless
        )
        return salted_join_with_counts(
            with_text_key(df, text_col),
            scores,
            deduplicated,
            TEXT_KEY,
            _DUPLICATE_COUNT_COLUMN,
        ).drop(*TEXT_KEY)

    def _store_weights(self) -> DataFrame:
        """Build the ``feature_idx, block, weights, is_first`` lookup table. ``is_first`` flags one block per feature."""
        width = self._block_width
        blocks = self.model.coefficients.groupBy(
            "feature_idx", F.expr(f"class_idx div {width} AS block")
        )
        blocks = blocks.agg(
            sum_by_index("weight", f"class_idx % {width}", width).alias("weights")
        )
        is_first = (
            "true"
            if width == self.model.class_count
            else "block = min(block) OVER (PARTITION BY feature_idx)"
        )
        return prepare_lookup_table(
            blocks.withColumn("is_first", F.expr(is_first)), "weights"
        )

    def _margins(self, term_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``keys``, the feature count ``found`` and ``margins``. Cost scales with the non-empty weight blocks."""
        width = self._block_width
        classes = self.model.classes
        weighted = term_counts.join(self._weight_blocks, "feature_idx", "left")
        first_block_filter = "FILTER (WHERE is_first IS NOT FALSE)"
        aggregations = (
            F.expr(f"count(feature_idx) {first_block_filter} AS found"),
            F.expr(
                f"sum(double(occurrences) * occurrences) {first_block_filter} AS squares"
            ),
            vector_sum("weights", width, weight="occurrences").alias("products"),
        )
        intercepts = [f"double('{category.intercept!r}')" for category in classes]
        if width == len(classes):
            margins = (
                f"{bias} + coalesce(products[{idx}] / sqrt(squares), 0d)"
                for idx, bias in enumerate(intercepts)
            )
            return (
                weighted.groupBy(*keys)
                .agg(*aggregations)
                .withColumn("margins", F.expr(f"array({', '.join(margins)})"))
            )

        blocks_sql = "map_from_entries(collect_list(struct(coalesce(block, -1), products))) AS blocks"
        margin_sql = f"bias + coalesce(try_element_at(blocks, idx div {width})[idx % {width}] / sqrt(squares), 0d)"
        return (
            weighted.groupBy(*keys, "block")
            .agg(*aggregations)
            .groupBy(*keys)
            .agg(
                F.expr("sum(found) AS found"),
                F.expr("sum(squares) AS squares"),
                F.expr(blocks_sql),
            )
            .withColumn(
                "margins",
                F.expr(
                    f"transform(array({', '.join(intercepts)}), (bias, idx) -> {margin_sql})"
                ),
            )
        )
