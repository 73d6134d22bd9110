"""Pipeline stages that turn raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the warehouse folder. All stages
except packing preserve their input columns, including extra columns of any name. Texts are never
truncated, nulls in other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailshelf.llm import corpus
from trailshelf.llm.decontamination import find_contamination
from trailshelf.llm.packing import packing_plan
from trailshelf.llm.pseudonyms import pseudonymize_text
from trailshelf.llm.rows import drop_rows, keep_deduplicated_rows, keyed_texts
from trailshelf.llm.simhash import find_near_duplicate_groups
from trailshelf.llm.tokenizing import Encoder, resolve_vocabulary_path
from trailshelf.llm.toxicity import build_toxicity_score_column, train_toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Train a toxicity model on the warehouse's labelled documents and drop rows scoring at or above the threshold.

    Null and empty texts are treated as clean. Scores depend only on the text, so duplicates get the same result.
    """
    labels = corpus.load_training_labels(
        spark, folder, "toxic", corpus.TOXICITY_HOLDOUT
    )
    model = train_toxicity_model(corpus.documents(spark, folder), labels)
    return docs.filter(
        build_toxicity_score_column(spark, model) < corpus.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group.

    Null ids sort last, ties are broken by text hash, and identical rows are deduplicated. All texts
    with no words, including null texts, form a single group.
    """
    groups = find_near_duplicate_groups(keyed_texts(docs))
    return keep_deduplicated_rows(
        docs, groups.filter("doc_id = component_id").select("doc_id").distinct()
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows whose overlap with the warehouse's benchmark is at or above the contamination threshold.

    Null and empty texts are kept. Rows with duplicate or null ids are each evaluated on their own text.
    """
    contamination = find_contamination(
        keyed_texts(docs), corpus.load_benchmark(spark, folder)
    )
    return drop_rows(
        docs, contamination.filter("contaminated").select("doc_id").distinct()
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Pseudonymize personal data in every row, including duplicates. Text lengths and nulls are preserved."""
    return docs.withColumn("text", pseudonymize_text(corpus.get_pseudonym_key(spark)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into sequences. A null or empty text takes one token."""
    return packing_plan(
        docs, Encoder(resolve_vocabulary_path(corpus.PACKING_VOCABULARY))
    )
