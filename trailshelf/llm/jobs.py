"""Jobs that run each operator over the full corpus in a warehouse folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailshelf.llm import corpus
from trailshelf.llm.decontamination import find_contamination
from trailshelf.llm.language_id import identify_languages, train_language_model
from trailshelf.llm.licenses import scan_licenses
from trailshelf.llm.packing import packing_plan
from trailshelf.llm.pseudonyms import pseudonymize
from trailshelf.llm.quality_classifier import score_quality, train_quality_model
from trailshelf.llm.quality_rules import evaluate_quality
from trailshelf.llm.simhash import find_near_duplicate_groups
from trailshelf.llm.token_counts import count_tokens
from trailshelf.llm.tokenizing import Encoder, resolve_vocabulary_path
from trailshelf.llm.toxicity import score_toxicity, train_toxicity_model
from trailshelf.sources.scratch import create_scratch_folder


def _to_predictions(
    scores: DataFrame, holdout: corpus.Holdout, threshold: float
) -> DataFrame:
    predicted = F.expr(f"int(score >= {threshold}d) AS predicted")
    return scores.select(
        "doc_id", holdout.column().alias("held_out"), "score", predicted
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document against the base quality rules and the thresholds for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(corpus.documents(spark, folder)).select(
        "doc_id", *count_cols, "base_failed", "kept", "outliers"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with context trees built from the training split."""
    docs = corpus.documents(spark, folder)
    held_out = corpus.LANGUAGE_HOLDOUT.column()
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(corpus.documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII in each document with pseudonyms and count the replacements by type."""
    return pseudonymize(
        corpus.documents(spark, folder), corpus.get_pseudonym_key(spark)
    )


def token_counts(
    spark: SparkSession, folder: str, cache: str | None = None
) -> DataFrame:
    """Count each document's tokens. Pass a ``cache`` folder to reuse the counts across runs."""
    encoder = Encoder(resolve_vocabulary_path(corpus.COUNTING_VOCABULARY))
    result = count_tokens(
        corpus.documents(spark, folder),
        encoder,
        cache or create_scratch_folder(spark, "token-cache"),
    )
    return result.counts.withColumn(
        "over_limit", F.col("n_tokens") > corpus.TOKEN_LIMIT
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence, with a checksum of its token ids."""
    return packing_plan(
        corpus.documents(spark, folder),
        Encoder(resolve_vocabulary_path(corpus.PACKING_VOCABULARY)),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model on the labels in the training split and score every document."""
    docs = corpus.documents(spark, folder)
    model = train_toxicity_model(
        docs,
        corpus.load_training_labels(spark, folder, "toxic", corpus.TOXICITY_HOLDOUT),
    )
    return _to_predictions(
        score_toxicity(docs, model), corpus.TOXICITY_HOLDOUT, corpus.TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality model on the labels in the training split and score every document."""
    docs = corpus.documents(spark, folder)
    weights = train_quality_model(
        docs,
        corpus.load_training_labels(spark, folder, "quality", corpus.QUALITY_HOLDOUT),
    )
    return _to_predictions(
        score_quality(docs, weights), corpus.QUALITY_HOLDOUT, corpus.QUALITY_THRESHOLD
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, with a digest of the matched item ids."""
    contamination = find_contamination(
        corpus.documents(spark, folder), corpus.load_benchmark(spark, folder)
    )
    item_exprs = (
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    )
    return contamination.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """List the licences detected in each document, with each notice's location and wording differences."""
    return scan_licenses(corpus.documents(spark, folder)).selectExpr(
        "doc_id",
        "array_join(sort_array(array_distinct(notices.license)), ',') AS licenses",
        "bigint(size(notices)) AS n_notices",
        "notices",
    )
