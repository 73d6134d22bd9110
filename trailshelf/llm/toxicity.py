"""Document toxicity scoring with a sentence-level subsequence-kernel support vector machine (SVM).

Labels are per document, but most sentences are harmless even in a toxic document. Training
therefore derives sentence labels first and fits the SVM to those. A small logistic regression
then calibrates a document's sentence margins into the probability that it is toxic.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailshelf.llm.arrays import reduce_segments, sigmoid
from trailshelf.llm.rows import sample_labelled_docs
from trailshelf.llm.sentence_svm import SentenceSvm, fit_sentence_svm
from trailshelf.llm.sentences import Sentences
from trailshelf.llm.workers import (
    LARGE_BLOCK_BYTES,
    WordCache,
    BroadcastModel,
    map_text_blocks,
    to_struct_array,
)
from trailshelf.operators.joins import join_lookup
from trailshelf.sources.scratch import materialize, materialize_with_metric

# A candidate word is significant (``proven``) if chance explains at most this fraction of the words with the same counts.
_FALSE_DISCOVERY_RATE = 0.05
_NEWTON_ITERATIONS = 100
_EVIDENCE_SCHEMA = "worst double, weight double, extent double"


class TrainingSampleLimits(NamedTuple):
    """Upper limits on the training sample. Only sentences, not whole documents, are collected to the driver."""

    documents: int = 12_000
    toxic_sentences: int = 4_000
    clean_sentences: int = 40_000
    sentence_bytes: int = 1_000


class SentenceScorer:
    """Aggregates SVM sentence margins per text, scoring each distinct word only once."""

    def __init__(self, svm: SentenceSvm):
        self._svm = svm
        self._memo = WordCache()

    def evidence(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's maximum margin (``worst``), log soft count of toxic sentences and log word count."""
        words, word_bounds, text_bounds = Sentences.of(texts)
        margins = reduce_segments(
            np.maximum,
            self._memo.apply(self._svm.word_margins, words).to_numpy(),
            word_bounds,
        )
        return to_struct_array(
            worst=reduce_segments(np.maximum, margins, text_bounds, empty=-1).clip(
                -1, 1
            ),
            weight=np.log1p(reduce_segments(np.add, margins.clip(0, 1), text_bounds)),
            extent=np.log1p(np.diff(word_bounds[text_bounds])),
        )


def _build_design_matrix(features: pa.StructArray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), *features.flatten()])


class ToxicityModel(NamedTuple):
    """A sentence scorer and its logistic calibration weights: an intercept, then one per ``evidence`` feature."""

    judge: SentenceScorer
    calibration: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            sigmoid(
                (
                    _build_design_matrix(self.judge.evidence(texts)) * self.calibration
                ).sum(axis=1)
            )
        )


def _find_candidate_toxic_words(documents: DataFrame, toxic_rate: float) -> DataFrame:
    """Return ``word, proven`` for words that occur almost exclusively in toxic documents.

    Among thousands of rare words, some do so by chance. A binomial model estimates how many,
    and ``proven`` flags the words that are statistically significant.
    """
    word_counts = (
        documents.selectExpr(
            "label", "explode(array_distinct(flatten(sentences))) AS word"
        )
        .groupBy("word")
        .agg(F.expr("count(*) AS uses"), F.expr("sum(label) AS toxic_uses"))
    )
    word_counts = materialize(word_counts, "word-uses")
    log_binomial_coeff = "aggregate(sequence(1L, toxic_uses), 0d, (total, n) -> total + ln((uses - toxic_uses + n) / n))"
    binomial_pmf = f"exp({log_binomial_coeff} + toxic_uses * ln({toxic_rate}d) + (uses - toxic_uses) * ln({1 - toxic_rate}d))"
    significance = (
        word_counts.groupBy("uses", "toxic_uses")
        .agg(F.expr("count(*) AS alike"))
        .withColumn("peers", F.expr("sum(alike) OVER (PARTITION BY uses)"))
        .filter(
            f"(toxic_uses + {2 * toxic_rate}d) / (uses + 2) > {(1 + toxic_rate) / 2}d"
        )
        .selectExpr(
            "uses",
            "toxic_uses",
            f"peers * {binomial_pmf} <= {_FALSE_DISCOVERY_RATE}d * alike AS proven",
        )
    )
    return join_lookup(word_counts, significance, ["uses", "toxic_uses"]).select(
        "word", "proven"
    )


def label_sentences(examples: DataFrame) -> DataFrame:
    """Derive sentence-level ``words, label`` rows from document-level ``example, label, text`` rows.

    Every sentence of a clean document is labelled clean. From a toxic document, only sentences with
    a candidate toxic word are kept, ignoring non-significant candidates if the document also has a
    significant one. The SVM learns one word per sentence, so a sentence with several candidates
    is split into one span per candidate.
    """
    sentences_col = map_text_blocks(
        lambda texts: Sentences.of(texts).to_arrow(), "text", "array<array<string>>"
    )
    documents = examples.select("example", "label", sentences_col.alias("sentences"))
    documents, toxic_rate = materialize_with_metric(
        documents, "sentences", "coalesce(avg(label), 0d)"
    )
    toxic_docs = documents.filter("label = 1")
    clean_docs = documents.filter("label = 0")
    tokens = toxic_docs.selectExpr(
        "example", "posexplode(sentences) AS (sentence, words)"
    )
    tokens = tokens.selectExpr(
        "example",
        "sentence",
        "size(words) AS length",
        "posexplode(words) AS (place, word)",
    )
    candidates = join_lookup(
        tokens, _find_candidate_toxic_words(documents, toxic_rate), ["word"]
    )
    candidates = candidates.withColumn(
        "explained", F.expr("max(proven) OVER (PARTITION BY example)")
    )
    sentence_window = "OVER (PARTITION BY example, sentence ORDER BY place)"
    spans = candidates.filter("proven OR NOT explained").selectExpr(
        "example",
        "sentence",
        f"if(row_number() {sentence_window} = 1, 0, place) AS start",
        f"coalesce(lead(place) {sentence_window}, length) AS stop",
    )
    spans = spans.groupBy("example").agg(
        F.expr("collect_list(struct(sentence, start, stop)) AS parts")
    )
    span_words_sql = "transform(parts, part -> slice(sentences[part.sentence], part.start + 1, part.stop - part.start))"
    toxic_sentences = toxic_docs.join(spans, "example").selectExpr(
        f"explode({span_words_sql}) AS words", "label"
    )
    return toxic_sentences.union(
        clean_docs.selectExpr("explode(sentences) AS words", "label")
    )


def train_sentence_svm(
    sentences: DataFrame, limits: TrainingSampleLimits = TrainingSampleLimits()
) -> SentenceSvm:
    """Fit the SVM on a hash-based sample of ``words, label`` rows, capped by ``limits``."""
    eligible = sentences.filter(
        f"octet_length(array_join(words, ' ')) BETWEEN 1 AND {limits.sentence_bytes}"
    )
    hash_ordered = (
        eligible.select("words", "label").distinct().orderBy(F.xxhash64("words"))
    )
    limit_by_label = {1: limits.toxic_sentences, 0: limits.clean_sentences}
    label_samples = (
        hash_ordered.filter(f"label = {label}").limit(max_rows)
        for label, max_rows in limit_by_label.items()
    )
    sample = pa.concat_tables(df.toArrow() for df in label_samples)
    return fit_sentence_svm(
        sample["words"].combine_chunks(), sample["label"].to_numpy()
    )


def _calibrate(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights by Newton's method. With no examples, the prior scores texts as clean."""
    prior = -np.eye(design.shape[1])[0]
    weights = prior
    for _ in range(_NEWTON_ITERATIONS):
        probabilities = sigmoid(design @ weights)
        hessian = (
            np.eye(len(prior))
            + (design.T * (probabilities * (1 - probabilities))) @ design
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) + prior - weights
        )
        weights = weights + step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            return weights
    raise RuntimeError(f"Calibration did not converge in {_NEWTON_ITERATIONS} steps.")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: TrainingSampleLimits = TrainingSampleLimits(),
) -> ToxicityModel:
    """Train a model on ``docs`` and ``labels``, which has ``doc_id`` and ``label`` (1 for toxic, 0 for clean).

    Other rows of ``labels`` are ignored, null text is treated as empty, and duplicates count once.
    With no toxic examples, the model classifies everything as clean.
    """
    examples = materialize(
        sample_labelled_docs(docs, labels, limits.documents), "toxicity-examples"
    )
    scorer = SentenceScorer(train_sentence_svm(label_sentences(examples), limits))
    broadcast_scorer = BroadcastModel(docs.sparkSession, scorer)
    features_col = map_text_blocks(
        lambda texts: broadcast_scorer.get().evidence(texts),
        "text",
        _EVIDENCE_SCHEMA,
        LARGE_BLOCK_BYTES,
    )
    scored = (
        examples.select("example", "label", features_col.alias("evidence"))
        .toArrow()
        .sort_by("example")
    )
    return ToxicityModel(
        scorer,
        _calibrate(
            _build_design_matrix(scored["evidence"].combine_chunks()),
            scored["label"].to_numpy(),
        ),
    )


def build_toxicity_score_column(
    spark: SparkSession, model: ToxicityModel, text_col: Column | str = "text"
) -> Column:
    """Return a column with the probability that the text is toxic, computed from all of its sentences."""
    broadcast_model = BroadcastModel(spark, model)
    return map_text_blocks(
        lambda texts: broadcast_model.get().scores(texts),
        text_col,
        "double",
        LARGE_BLOCK_BYTES,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` for every row, scoring its full text without a shuffle.

    Null and empty texts have no sentences and score as clean. Identical texts get identical scores.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    return docs.select(
        "doc_id", build_toxicity_score_column(docs.sparkSession, model).alias("score")
    )
