"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Follow-the-regularized-leader (McMahan et al., 2013) uses per-feature learning rates and keeps the
weights of weakly supported features at exactly zero. Training is distributed by iterative
parameter mixing: each shard trains for one epoch from the same state, and the resulting states
are averaged.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailshelf.llm.arrays import owners, reduce_segments, run_bounds, mix_bits, sigmoid
from trailshelf.llm.rows import sample_labelled_docs
from trailshelf.llm.text_blocks import (
    HASH_BASE,
    TextBlock,
    build_byte_class_table,
    iter_blocks,
)
from trailshelf.llm.workers import SMALL_BLOCK_BYTES, BroadcastModel, map_text_blocks
from trailshelf.settings import SHUFFLE_PARTITIONS
from trailshelf.sources.scratch import materialize_with_metric

FEATURE_BITS = 20
MAX_TRAINING_DOCUMENTS = 20_000

# Treat punctuation runs as words and preserve case, since both help identify low-quality text.
_WORD_CLASSES = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]", rb"\S")
_BIAS, _ECHO = 0, 1
SHARD_BYTES = 6 * 1024 * 1024
_STATE_RANGES = 64
_STATE_SCHEMA = "range bigint, state binary"


class FtrlSettings(NamedTuple):
    """FTRL hyperparameters. The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.02
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the FTRL accumulators ``z`` (adjusted gradient sum) and ``n`` (squared gradient sum)."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


class SparseRows(NamedTuple):
    """A CSR sparse matrix whose row ``i`` holds the entries ``bounds[i]:bounds[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def hashed_ngrams(texts: pa.Array) -> SparseRows:
    """Return hashed unigram and bigram features for each text.

    Values are square roots of relative frequencies (L2-normalized), with the bias then set to 1.
    All repeated-word bigrams share one feature, so repetition is detected for any word.
    """
    block = TextBlock.of(texts)
    words = block.runs(_WORD_CLASSES)
    hashes = block.hashes(words)
    row_ids = owners(words.bounds)
    bigram_starts = np.flatnonzero(row_ids[1:] == row_ids[:-1])
    left = hashes[bigram_starts]
    right = hashes[bigram_starts + 1]
    bigram_hashes = np.where(left == right, _ECHO, mix_bits(left * HASH_BASE + right))

    feature_mask = (1 << FEATURE_BITS) - 1
    features = (
        np.concatenate(
            [hashes, bigram_hashes, np.full(len(texts), _BIAS, np.uint64)]
        ).view(np.int64)
        & feature_mask
    )
    row_ids = np.concatenate([row_ids, row_ids[bigram_starts], np.arange(len(texts))])
    packed_keys = np.sort(row_ids << FEATURE_BITS | features)
    key_bounds = run_bounds(packed_keys)
    packed_keys = packed_keys[key_bounds[:-1]]
    row_totals = np.bincount(row_ids)
    features = packed_keys & feature_mask
    row_ids = packed_keys >> FEATURE_BITS
    values = np.where(
        features == _BIAS, 1.0, np.sqrt(np.diff(key_bounds) / row_totals[row_ids])
    )
    return SparseRows(features, values, run_bounds(row_ids))


def _train_shard(
    examples: pa.Table, state: BroadcastModel, ftrl: FtrlSettings
) -> pa.Table:
    """Run one online pass over the examples and return the updated optimizer state, split into ranges."""
    z, n = state.get().astype(np.float64)
    examples = examples.sort_by("example")
    labels = iter(examples["label"].to_pylist())
    for texts in iter_blocks(examples["text"].combine_chunks(), SMALL_BLOCK_BYTES):
        rows = hashed_ngrams(texts)
        for start, end, label in zip(rows.bounds, rows.bounds[1:], labels):
            features = rows.features[start:end]
            values = rows.values[start:end]
            prev_z, prev_n = z[features], n[features]
            weights = ftrl.weights(prev_z, prev_n)
            gradient = (sigmoid(weights @ values) - label) * values
            n[features] = new_n = prev_n + gradient * gradient
            z[features] = (
                prev_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(prev_n)) / ftrl.alpha * weights
            )
    state_ranges = np.stack([z, n]).astype(np.float32).reshape(_STATE_RANGES, -1)
    return pa.table(
        {"range": np.arange(_STATE_RANGES), "state": list(map(bytes, state_ranges))}
    )


def _stack_states(states: pa.Table) -> np.ndarray:
    return np.stack(
        [np.frombuffer(state, np.float32) for state in states["state"].to_pylist()]
    )


def _average_states(states: pa.Table) -> pa.Table:
    mean = _stack_states(states).mean(axis=0, dtype=np.float64).astype(np.float32)
    return pa.table({"range": states["range"][:1], "state": [bytes(mean)]})


def _run_epoch(shards: DataFrame, state: np.ndarray, ftrl: FtrlSettings) -> np.ndarray:
    """Train each shard from ``state`` and return the mean state, averaged per range on the executors."""
    broadcast_state = BroadcastModel(shards.sparkSession, state)
    shard_states = shards.groupBy("shard").applyInArrow(
        lambda examples: _train_shard(examples, broadcast_state, ftrl), _STATE_SCHEMA
    )
    averaged = (
        shard_states.groupBy("range")
        .applyInArrow(_average_states, _STATE_SCHEMA)
        .toArrow()
        .sort_by("range")
    )
    broadcast_state.discard()
    return _stack_states(averaged).reshape(state.shape)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    ftrl: FtrlSettings = FtrlSettings(),
) -> np.ndarray:
    """Train on the full text of at most ``max_documents`` documents and return the hashed feature weights.

    ``labels`` has ``doc_id`` and ``label`` (1 for high quality, 0 for low); other rows are ignored.
    Null text is treated as empty and examples are deduplicated. With no examples, all weights are 0.
    """
    sample = sample_labelled_docs(docs, labels, max_documents)
    sample, size_bytes = materialize_with_metric(
        sample, "quality-examples", "sum(octet_length(text))"
    )
    shard_count = max(1, math.ceil((size_bytes or 0) / SHARD_BYTES))
    sample = sample.withColumn("shard", F.pmod("example", F.lit(shard_count)))
    shards = sample.repartition(
        SHUFFLE_PARTITIONS.value(docs.sparkSession), "shard"
    ).persist()
    state = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    try:
        for _ in range(0 if shards.isEmpty() else ftrl.epochs):
            state = _run_epoch(shards, state, ftrl)
    finally:
        shards.unpersist()
    return ftrl.weights(*state)


def quality_score(
    spark: SparkSession, weights: np.ndarray, text: Column | str = "text"
) -> Column:
    """Return the probability that ``text`` is high quality, computed as ``sigmoid(features @ weights)``."""
    broadcast_weights = BroadcastModel(spark, weights)

    def score_block(texts: pa.Array) -> pa.Array:
        rows = hashed_ngrams(texts)
        return pa.array(
            sigmoid(
                reduce_segments(
                    np.add,
                    broadcast_weights.get()[rows.features] * rows.values,
                    rows.bounds,
                )
            )
        )

    return map_text_blocks(score_block, text, "double")


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Score each row's full text and return ``doc_id, score``, without a shuffle.

    Null and empty texts are scored on the bias alone, and identical texts get identical scores.
    Null IDs and duplicate rows are preserved, other columns are ignored, and empty input produces
    empty output.
    """
    return docs.select(
        "doc_id", quality_score(docs.sparkSession, weights).alias("score")
    )
