"""Readers for the corpus tables in a warehouse folder, and production settings shared by the corpus jobs."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COUNTING_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7

# Spark redacts the values of config keys containing "secret" wherever it lists them.
PSEUDONYM_KEY_SETTING = "spark.trailshelf.pseudonyms.secret"
_TRIAL_KEY = "a public key for trial runs"

logger = logging.getLogger(__name__)


class Holdout(NamedTuple):
    """A holdout split: documents with ``crc32(doc_id) % folds == fold`` must be excluded from training."""

    folds: int
    fold: int

    def column(self) -> Column:
        """Return a boolean column that flags held-out rows. Rows with a null id are never held out."""
        return F.expr(f"crc32(string(doc_id)) % {self.folds} <=> {self.fold}")


LANGUAGE_HOLDOUT = Holdout(4, 2)
QUALITY_HOLDOUT = Holdout(4, 2)
TOXICITY_HOLDOUT = Holdout(5, 0)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load the documents table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def load_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Load the benchmark items (``item_id, text``) that must be excluded from training data."""
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def load_training_labels(
    spark: SparkSession, folder: str, label_col: str, holdout: Holdout
) -> DataFrame:
    """Load the manual ``quality`` or ``toxic`` labels as ``doc_id, label``, excluding the holdout set."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.filter(~holdout.column()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. If it is unset, warn and return a publicly known default."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logger.warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_KEY_SETTING,
        )
    return key or _TRIAL_KEY
