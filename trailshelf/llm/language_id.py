"""Language identification: predict the language whose context tree encodes a text in the fewest bits."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailshelf.llm.arrays import reduce_segments
from trailshelf.llm.context_tree import MAX_ORDER, ContextTree, byte_ngrams, order_mask
from trailshelf.llm.text_blocks import TextBlock, build_byte_class_table, iter_blocks
from trailshelf.llm.workers import (
    LARGE_BLOCK_BYTES,
    BroadcastModel,
    map_text_blocks,
    sanitize_text,
    to_struct_array,
)
from trailshelf.operators.joins import join_lookup
from trailshelf.sources.scratch import materialize

UNDETERMINED = "und"

_IS_LETTER_BYTE = build_byte_class_table(rb"[a-z\x80-\xff]").astype(bool)


def normalize_texts(texts: pa.Array) -> TextBlock:
    """Lowercase the texts and collapse each run of ASCII non-letters to one space, dropping leading runs.

    Digits, punctuation and case reflect a site's layout more than its language.
    """
    block = TextBlock.of(pc.utf8_lower(texts))
    in_word = _IS_LETTER_BYTE[block.data]
    follows_word = np.concatenate([[False], in_word])
    follows_word[block.bounds] = False
    keep_idx = np.flatnonzero(in_word | follows_word[:-1])
    return TextBlock(
        np.where(in_word, block.data, ord(" "))[keep_idx],
        np.searchsorted(keep_idx, block.bounds),
    )


class LanguageModel(NamedTuple):
    """One static context tree per language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return exact code lengths in bits, with one row per normalized text and one column per language."""
        block = normalize_texts(texts)
        encoded = pa.array(byte_ngrams(block, self.order)).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        bits_per_byte = (
            tree.code_lengths(unique_ngrams)[indices] for tree in self.trees.values()
        )
        return np.column_stack(
            [reduce_segments(np.add, bits, block.bounds) for bits in bits_per_byte]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language (``lang_pred``), with its probability (``score``) and ``code_bits``."""
        languages = np.array([*self.trees, UNDETERMINED], object)
        best = np.full(len(texts), len(self.trees))
        score = np.zeros(len(texts))
        code_bits = np.zeros(len(texts))
        with_letters = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.trees and len(with_letters):
            bits = self.code_lengths(texts.take(with_letters))
            best[with_letters], code_bits[with_letters] = bits.argmin(axis=1), bits.min(
                axis=1
            )
            score[with_letters] = 1 / np.exp2(code_bits[with_letters, None] - bits).sum(
                axis=1
            )
        return to_struct_array(
            lang_pred=pa.array(languages[best], pa.string()),
            score=score,
            code_bits=code_bits,
        )


def count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count byte n-grams with up to ``order`` bytes of context, returning ``lang, context_length, gram, count``."""

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for texts in iter_blocks(
                    batch["text"].filter(pc.equal(batch["lang"], lang)),
                    LARGE_BLOCK_BYTES,
                ):
                    ngrams, counts = np.unique(
                        byte_ngrams(normalize_texts(texts), order), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    labelled = examples.filter("lang IS NOT NULL").select(
        F.expr("string(lang) AS lang"), sanitize_text("text").alias("text")
    )
    stack_args = ", ".join(
        f"{length}, gram & {order_mask(length)}L" for length in range(order + 1)
    )
    return (
        labelled.mapInArrow(
            count_partition_ngrams, "lang string, gram bigint, count bigint"
        )
        .groupBy("lang", "gram")
        .agg(F.expr("sum(count) AS count"))
        .selectExpr(
            "lang",
            f"stack({order + 1}, {stack_args}) AS (context_length, gram)",
            "count",
        )
        .groupBy("lang", "context_length", "gram")
        .agg(F.expr("sum(count) AS count"))
    )


def _prune_ngrams(counts: DataFrame, max_nodes: int) -> DataFrame:
    """Keep each language's most frequent n-grams, with their contexts' ``total`` and ``symbols`` before pruning.

    The ``max_nodes`` budget is shared evenly, and any share a small language does not use goes to the
    larger ones. A language's n-grams with equal counts are kept or pruned together. A lower-order
    suffix never has a lower count than its n-gram, so deep, rare branches are pruned first.
    """
    min_counts = (
        counts.groupBy("lang", "count")
        .agg(F.expr("count(*) AS nodes"))
        .withColumn(
            "tree_size",
            F.expr("sum(nodes) OVER (PARTITION BY lang ORDER BY count DESC)"),
        )
        .filter(f"tree_size <= {max_nodes}")
        .withColumn("spent", F.expr("sum(nodes) OVER (ORDER BY tree_size, lang)"))
        .filter(f"spent <= {max_nodes}")
        .groupBy("lang")
        .agg(F.expr("min(count) AS lowest"))
    )
    window_sql = "OVER (PARTITION BY lang, context_length, shiftright(gram, 8))"
    with_totals = counts.selectExpr(
        "*",
        f"sum(count) {window_sql} AS total",
        f"int(count(*) {window_sql}) AS symbols",
    )
    return (
        join_lookup(with_totals, min_counts, ["lang"])
        .filter("count >= lowest")
        .select(with_totals.columns)
    )


def train_language_model(
    examples: DataFrame, order: int = 4, max_nodes: int = 1_000_000
) -> LanguageModel:
    """Train one static context tree per language from all byte n-grams in the ``text, lang`` rows.

    The trees hold at most ``max_nodes`` n-grams in total, which bounds the data collected and
    broadcast. Rows with a null language are ignored, null texts are treated as empty, and duplicate
    rows are each counted.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}, not {order}")
    nodes = _prune_ngrams(
        materialize(count_ngrams(examples, order), "byte-grams"), max_nodes
    ).toArrow()
    trees = {}
    for lang in sorted(nodes["lang"].unique().to_pylist()):
        lang_nodes = nodes.filter(pc.equal(nodes["lang"], lang))
        columns = (
            lang_nodes[name].to_numpy()
            for name in ("context_length", "gram", "count", "total", "symbols")
        )
        trees[lang] = ContextTree(order, *columns)
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score, code_bits`` for every row, predicted from its full text without a shuffle.

    ``score`` is the predicted language's posterior probability under a uniform prior. Ties are broken
    alphabetically. Texts that are null, empty or contain no letters are labelled ``und`` with score 0,
    as are all texts if the model is empty. Null ids and duplicate rows are preserved, other columns
    are ignored, and empty input produces empty output.
    """
    broadcast_model = BroadcastModel(docs.sparkSession, model)
    schema = "lang_pred string, score double, code_bits double"
    prediction = map_text_blocks(
        lambda texts: broadcast_model.get().predict(texts),
        "text",
        schema,
        LARGE_BLOCK_BYTES,
    )
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )
