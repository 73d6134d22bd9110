"""Jobs that replay the warehouse's history through a streaming job and return its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailshelf.incremental.activity import CrawlSessions, DailyCategoryItems
from trailshelf.incremental.base import MaintainedTable
from trailshelf.incremental.stores import (
    ConfidentCategories,
    FirstSightings,
    StoreDistributions,
)
from trailshelf.incremental.trails import Observations
from trailshelf.plans.warehouse import load_table_and_classifier
from trailshelf.sources.results import read_predictions
from trailshelf.sources.scratch import create_scratch_folder
from trailshelf.streaming.feeds import replay_export_lines, replay_trail_rows
from trailshelf.streaming.jobs import classify_exports, maintain


def _replay_into_table(
    kind: type[MaintainedTable], spark: SparkSession, folder: str
) -> DataFrame:
    trails_df, classifier = load_table_and_classifier(spark, folder)
    table = kind(create_scratch_folder(spark, "table"), classifier)
    maintain(table, replay_trail_rows(trails_df)).awaitTermination()
    return table.read()


def stream_breadcrumb_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Classify trails as export files arrive, appending each prediction exactly once."""
    lines_df, classifier = load_table_and_classifier(spark, folder, "breadcrumb_lines")
    predictions_path, quarantine_path, checkpoint_path = (
        create_scratch_folder(spark, name)
        for name in ("predictions", "quarantine", "checkpoint")
    )
    classify_exports(
        replay_export_lines(lines_df),
        classifier,
        predictions_path,
        quarantine_path,
        checkpoint_path,
    ).awaitTermination()
    return read_predictions(spark, predictions_path)


def stream_store_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each store's category distribution."""
    return _replay_into_table(StoreDistributions, spark, folder)


def stream_store_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the high-confidence store categories, removing those that no longer qualify."""
    return _replay_into_table(ConfidentCategories, spark, folder)


def stream_daily_category_items(spark: SparkSession, folder: str) -> DataFrame:
    """Track items per category and crawl day, counting late-arriving data separately."""
    return _replay_into_table(DailyCategoryItems, spark, folder)


def stream_crawl_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Detect and summarise each store's crawl sessions."""
    return _replay_into_table(CrawlSessions, spark, folder)


def stream_new_store_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Report when each store category is first seen with high confidence."""
    return _replay_into_table(FirstSightings, spark, folder)


def stream_predictions_without_redeliveries(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Deduplicate and classify an at-least-once feed, emitting each observation once."""
    return _replay_into_table(Observations, spark, folder)
