"""Jobs that incrementally load a table, one batch per month of deliveries.

Pass ``output`` to persist the table between runs; later runs then skip deliveries already loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailshelf.incremental.base import MaintainedTable
from trailshelf.incremental.history import CategoryHistory
from trailshelf.incremental.stores import LatestCrawlCategories, StoreDistributions
from trailshelf.incremental.trails import LiveTrails, TrailScores
from trailshelf.plans.warehouse import load_table_and_classifier
from trailshelf.sources.scratch import create_scratch_folder


def _load(
    kind: type[MaintainedTable], spark: SparkSession, folder: str, output: str | None
) -> DataFrame:
    trails_df, classifier = load_table_and_classifier(spark, folder)
    table = kind(output or create_scratch_folder(spark, "table"), classifier)
    table.load_months(trails_df)
    return table.read()


def merge_store_totals(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge each monthly batch into the persisted store totals, without rescoring historical rows."""
    return _load(StoreDistributions, spark, folder, output)


def upsert_latest_trails(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Classify and upsert each store's active trails, handling duplicate, corrected and late-arriving rows."""
    return _load(LiveTrails, spark, folder, output)


def refresh_recrawled_stores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replace a store's high-confidence categories whenever it is recrawled."""
    return _load(LatestCrawlCategories, spark, folder, output)


def trail_score_cache(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cache trail scores in a table so that each batch only scores new trails."""
    return _load(TrailScores, spark, folder, output)


def store_category_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain validity intervals for each store's high-confidence categories, for point-in-time lookups."""
    return _load(CategoryHistory, spark, folder, output)
