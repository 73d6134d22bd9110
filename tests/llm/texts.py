"""Synthetic test documents: random prose in invented languages, and a table of edge-case rows."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.examples import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"

SYLLABLES = {
    "aa": "ba be bi da de ka ke la le ma me na ne".split(),
    "bb": "wä zü ber gen hei lich ung ver ach ein de".split(),
    "cc": "ño ción que ra ga mente ado ja ez la ba".split(),
}

# Names that collide with the operators' own columns, including case variants, plus one that needs quoting.
CLASHING_NAMES = (
    "score label words lines line count fingerprint root component_id row_key ROW_KEY_ copy_no copy content "
    "content_digest n_words kept piece start length ids offset sequence_id shard found kind format digits "
    "prediction notices contaminated winnowed row_no example a.b"
).split()


def prose(seed: int, words: int = 60, lang: str = "aa") -> str:
    """Generate sentences of random words, with a few sentences per line."""
    rng, sentences = random.Random(seed), []
    while words:
        length = min(words, rng.randint(4, 12))
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        words -= length
    return "".join(sentences).rstrip()


def insert_words(text: str, extra_words: Sequence[str], seed: int = 0) -> str:
    """Return the text with each of ``extra_words`` inserted at a random word boundary."""
    rng, words = random.Random(seed), text.split(" ")
    for word in extra_words:
        words.insert(rng.randrange(len(words) + 1), word)
    return " ".join(words)


LONG_TEXT = prose(99, 150_000)

EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "aa", None, 0),
    (3, " \t\n", None, "web", 3),
    (4, prose(4), "aa", "web", None),
    (4, prose(4), "aa", "web", None),
    (4, prose(5), "aa", "web", None),
    (6, prose(4), "aa", "web", None),
    (7, LONG_TEXT, "aa", "web", len(LONG_TEXT)),
    (8, "\0 😀 ǅ İ    12", "aa", "web", 14),
    (None, prose(9), "aa", "web", None),
    (None, None, None, None, None),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def make_edge_case_docs(
    spark: SparkSession, rows: Iterable[Sequence] = EDGE_CASE_ROWS
) -> DataFrame:
    """Create a documents DataFrame from the rows, with an extra column for each of ``CLASHING_NAMES``."""
    return create_df(spark, rows, DOCUMENTS_SCHEMA).select(
        "*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES)
    )


def sorted_ids(rows: Iterable[Sequence]) -> list[int | None]:
    """Return the first field of each row, sorted with nulls first."""
    return sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is not None, doc_id)
    )


def to_string_array(texts: Iterable[str]) -> pa.Array:
    return pa.array(list(texts), pa.string())
