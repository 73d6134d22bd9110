"""Row selection helpers for document tables whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailshelf.operators.ranking import top_per_group


def row_key() -> Column:
    """Build a composite key from the id and the text hash. It sorts by id, with nulls last."""
    return F.expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS content)"
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the texts with ``row_key`` as ``doc_id``, so an operator's results can be joined back to the rows."""
    return docs.select(row_key().alias("doc_id"), "text")


def _unused_column_name(docs: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def drop_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows whose ``row_key`` is in the single-column DataFrame ``keys``, preserving all columns."""
    key_col = _unused_column_name(docs, "row_key")
    return (
        docs.withColumn(key_col, row_key())
        .join(keys.toDF(key_col), key_col, "left_anti")
        .drop(key_col)
    )


def keep_deduplicated_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row, with all its columns, for each ``row_key`` in the single-column DataFrame ``keys``.

    Texts are shuffled only once, and are deduplicated both before and after that shuffle. If
    duplicates differ in other columns, a hash of the whole row breaks the tie.
    """
    key_col, hash_col, rank_col = (
        _unused_column_name(docs, name) for name in ("row_key", "lot", "copy_no")
    )
    # Stored keys have nullable fields. Deferring the cast until the join would cause a second shuffle.
    typed_key = row_key().cast(keys.schema[0].dataType)
    keyed_docs = docs.withColumns(
        {key_col: typed_key, hash_col: F.xxhash64(F.struct("*").cast("string"))}
    )
    deduplicated = top_per_group(keyed_docs, [key_col], [hash_col], 1, rank_col)
    return deduplicated.join(keys.toDF(key_col), key_col, "left_semi").drop(
        key_col, hash_col, rank_col
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``example, label, text`` for up to ``max_documents`` labelled documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label``; rows with a null id or a label other than 0 or 1 are
    ignored. Results are deduplicated by text and label, and ``example`` is the hash of the two. Only
    the sampled ids are broadcast, so the corpus is never shuffled.
    """
    valid_labels = labels.selectExpr("doc_id", "int(label) AS label").filter(
        "label IN (0, 1)"
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "label").limit(
        max_documents
    )
    texts = docs.selectExpr("doc_id", "coalesce(string(text), '') AS text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.selectExpr(
        "xxhash64(text, label) AS example", "label", "text"
    ).distinct()
