"""Read dictionaries in the WordNet layout: one index and one exception list per word class."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailshelf.sources.filesystem import list_names

WORD_CLASSES = ("noun", "verb", "adj", "adv")
INDEX_FILES = tuple(f"index.{word_class}" for word_class in WORD_CLASSES)
EXCEPTION_FILES = tuple(f"{word_class}.exc" for word_class in WORD_CLASSES)

# Regular English inflections from WordNet's published rules of detachment, as
# (suffix, replacement ending) pairs per word class.
ENGLISH_SUFFIX_RULES = {
    "noun": (
        ("s", ""),
        ("ses", "s"),
        ("xes", "x"),
        ("zes", "z"),
        ("ches", "ch"),
        ("shes", "sh"),
        ("men", "man"),
        ("ies", "y"),
    ),
    "verb": (
        ("s", ""),
        ("ies", "y"),
        ("es", "e"),
        ("es", ""),
        ("ed", "e"),
        ("ed", ""),
        ("ing", "e"),
        ("ing", ""),
    ),
    "adj": (("er", ""), ("est", ""), ("er", "e"), ("est", "e")),
}


def build_english_suffix_rules(spark: SparkSession) -> DataFrame:
    """Return ``ENGLISH_SUFFIX_RULES`` as a DataFrame of ``word_class, suffix, ending``."""
    rules = [
        {"word_class": word_class, "suffix": suffix, "ending": ending}
        for word_class, replacements in ENGLISH_SUFFIX_RULES.items()
        for suffix, ending in replacements
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rules))


def read_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index and exception files in ``folder`` as ``file_name, raw_line``.

    Each file may also be a ``file_name=...`` partition directory of part files, as written by Spark.
    """
    expected_files = INDEX_FILES + EXCEPTION_FILES
    found_files = [
        name
        for name in list_names(spark, folder)
        if name.removeprefix("file_name=") in expected_files
    ]
    if not found_files:
        raise FileNotFoundError(
            f"{folder} holds none of the dictionary files {', '.join(expected_files)}"
        )
    file_name = F.regexp_extract(
        "_metadata.file_path", rf"[/=]({'|'.join(expected_files)})(/part-[^/]+)?$", 1
    )
    lines_df = spark.read.text(
        [f"{folder}/{name}" for name in found_files], recursiveFileLookup=True
    )
    return lines_df.select(
        file_name.alias("file_name"), F.col("value").alias("raw_line")
    )
