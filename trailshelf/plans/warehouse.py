"""Warehouse access: a directory with one Parquet table, ``<name>.parquet``, per input."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from trailshelf.concurrency import run_in_parallel
from trailshelf.operators.classifier import Classifier
from trailshelf.operators.lexicon import Lexicon
from trailshelf.settings import BROADCAST_LIMIT
from trailshelf.sources.filesystem import get_file_versions
from trailshelf.sources.model_files import load_model
from trailshelf.sources.scratch import is_still_stored
from trailshelf.streaming.feeds import TRAIL_ROWS_SCHEMA

DEFAULT_MODEL = "current"

TABLE_SCHEMAS = {
    "breadcrumbs": TRAIL_ROWS_SCHEMA,
    "breadcrumb_lines": "line_id bigint, file_name string, line_no bigint, raw_line string",
    "product_texts": "text_id bigint, store_id bigint, product_text string",
    "product_listings": "listing_id bigint, product_id bigint, store_id bigint, bread_crumbs string",
    "labelled_trails": "label_id bigint, store_id bigint, bread_crumbs string, category string",
    "model_files": "model_name string, model_json string",
    "dictionary_lines": "file_name string, line_no bigint, raw_line string",
    "suffix_rules": "word_class string, suffix string, ending string",
}

_DICTIONARY_TABLES = ("dictionary_lines", "suffix_rules")

Prepared = TypeVar("Prepared", Lexicon, Classifier)

# Cached lexicons and classifiers, each with the session, broadcast limit and file versions used to build it.
_prepared_cache: dict[tuple[str, str], tuple[tuple, Lexicon | Classifier]] = {}


class Warehouse:
    """Reads the tables in ``folder`` and builds the lexicon and classifiers used for scoring.

    Lexicons and classifiers are cached across a session's jobs until their source files change.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read one of the tables in ``TABLE_SCHEMAS``."""
        return self._spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def lexicon(self) -> Lexicon:
        """Return the lexicon built from the warehouse's dictionary and suffix rules."""
        return self._once(
            "lexicon",
            _DICTIONARY_TABLES,
            lambda: Lexicon.build(*map(self.table, _DICTIONARY_TABLES)),
        )

    def classifier(self, model_name: str = DEFAULT_MODEL) -> Classifier:
        """Return the classifier for a model. Raises ``InvalidModelError`` if the model is missing or invalid."""

        def build_classifier() -> Classifier:
            model_files_df = self.table("model_files")
            return Classifier(
                *run_in_parallel(
                    self._spark,
                    lambda: load_model(model_files_df, model_name),
                    self.lexicon,
                )
            )

        return self._once(
            f"classifier {model_name}",
            ("model_files", *_DICTIONARY_TABLES),
            build_classifier,
        )

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def _once(
        self,
        cache_key: str,
        table_names: tuple[str, ...],
        build: Callable[[], Prepared],
    ) -> Prepared:
        file_versions = [
            get_file_versions(self._spark, self._path(name)) for name in table_names
        ]
        signature = (self._spark, BROADCAST_LIMIT.value(self._spark), file_versions)
        cached_signature, prepared = _prepared_cache.get(
            (self._folder, cache_key), (None, None)
        )
        if cached_signature != signature or not all(
            map(is_still_stored, prepared.stored_tables)
        ):
            prepared = build()
            _prepared_cache[self._folder, cache_key] = (signature, prepared)
        return prepared


def load_table_and_classifier(
    spark: SparkSession, folder: str, name: str = "breadcrumbs"
) -> tuple[DataFrame, Classifier]:
    """Load the inputs most jobs need: one table and the classifier for the default model."""
    warehouse = Warehouse(spark, folder)
    return warehouse.table(name), warehouse.classifier()
