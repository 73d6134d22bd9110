"""Incrementally maintained validity periods for each store's high-confidence categories."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailshelf.functions.utc import gap_exceeds, time_bucket
from trailshelf.incremental.base import MaintainedTable
from trailshelf.incremental.stores import CRAWL_LENGTH
from trailshelf.operators.classifier import Classifier
from trailshelf.operators.stores import NAMED_STORE_KEYS, store_totals
from trailshelf.operators.trails import (
    CONFIDENCE_THRESHOLD,
    score_usable_rows,
    sum_columns,
)
from trailshelf.sources.stored_table import StoredTable

_DAYS_SCHEMA = (
    "store_id bigint, day bigint, first_crawled timestamp, last_crawled timestamp, "
    "store_name string, class_idx int, no_items bigint, weighted_confidence double"
)
_CRAWL_COLUMNS = ("store_id", "crawl_no", "crawl_start", "next_start")


class CategoryHistory(MaintainedTable):
    """SCD Type 2 history of each store's high-confidence categories, under any store name.

    A store's rows are sessionized into crawls: a gap longer than ``CRAWL_LENGTH`` starts a new one.
    A period is a maximal run of consecutive crawls with the category. It is valid from the start of
    its first crawl until the start of the crawl following the run, if there is one.

    Rows from the same day always belong to the same crawl, so a state table stores only daily time
    ranges and totals. Each batch recomputes the periods of the affected stores from that state, so
    late-arriving rows can extend, split, merge or remove periods.
    """

    schema = "store_id bigint, category_id bigint, valid_from timestamp, valid_to timestamp, crawls bigint"
    key = ("store_id", "category_id", "valid_from")

    def __init__(self, path: str, classifier: Classifier):
        super().__init__(path, classifier)
        self._days = StoredTable(self.model.spark, f"{self.folder}/days", _DAYS_SCHEMA)

    def summarize(self, df: DataFrame, apart: tuple[str, ...]) -> DataFrame:
        valid_rows = df.filter("store_id IS NOT NULL AND crawled_at IS NOT NULL")
        valid_rows = valid_rows.withColumn(
            "day", time_bucket("crawled_at", CRAWL_LENGTH)
        )
        daily_ranges = valid_rows.groupBy(*apart, "store_id", "day").agg(
            F.expr("min(crawled_at) AS first_crawled"),
            F.expr("max(crawled_at) AS last_crawled"),
        )
        group_cols = [*apart, *NAMED_STORE_KEYS, "day", "class_idx"]
        totals = store_totals(
            score_usable_rows(valid_rows, self.classifier), self.model, group_cols
        )
        return daily_ranges.unionByName(
            totals.select(*group_cols, "no_items", "weighted_confidence"),
            allowMissingColumns=True,
        )

    def merge(self, batch: str, summary: DataFrame) -> None:
        self._days.commit(batch, summary)
        affected_stores = summary.filter("class_idx IS NULL").select("store_id")
        daily_stats = self._days.read(affected_stores)
        crawl_categories = (
            daily_stats.filter("class_idx IS NOT NULL")
            .join(_crawls(daily_stats.filter("class_idx IS NULL")), ["store_id", "day"])
            .groupBy(*_CRAWL_COLUMNS, "store_name", "class_idx")
            .agg(*sum_columns("no_items", "weighted_confidence"))
            .filter(f"weighted_confidence / no_items > {CONFIDENCE_THRESHOLD}d")
            .select(*_CRAWL_COLUMNS, self.model.category_id())
        )
        self.table.commit(
            batch,
            _merge_consecutive_crawls(crawl_categories),
            deletes=self.table.read(affected_stores),
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the periods valid at ``timestamp``: each store's categories from its latest crawl at that time."""
        has_ended = F.coalesce(F.col("valid_to") <= timestamp, F.lit(False))
        return self.read().filter((F.col("valid_from") <= timestamp) & ~has_ended)


def _crawls(daily_ranges: DataFrame) -> DataFrame:
    """Sessionize each store's days, returning the crawl number, crawl start and next crawl start per day."""
    day_window = "PARTITION BY store_id ORDER BY day"
    crawl_window = "PARTITION BY store_id ORDER BY crawl_no"
    starts_new_crawl = gap_exceeds(
        CRAWL_LENGTH, later="first", earlier=f"lag(last) OVER ({day_window})"
    )
    return (
        daily_ranges.groupBy("store_id", "day")
        .agg(F.expr("min(first_crawled) AS first"), F.expr("max(last_crawled) AS last"))
        .withColumn("follows_pause", starts_new_crawl)
        .selectExpr("*", f"count_if(follows_pause) OVER ({day_window}) AS crawl_no")
        .selectExpr(
            "store_id",
            "day",
            "crawl_no",
            f"min(first) OVER ({crawl_window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW) AS crawl_start",
            f"min(first) OVER ({crawl_window} RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS next_start",
        )
    )


def _merge_consecutive_crawls(crawl_categories: DataFrame) -> DataFrame:
    """Merge consecutive crawls with the same category into periods (gaps and islands).

    The difference between the crawl number and its dense rank is constant within a period.
    """
    run_id_sql = "crawl_no - dense_rank() OVER (PARTITION BY store_id, category_id ORDER BY crawl_no) AS run"
    return (
        crawl_categories.selectExpr("*", run_id_sql)
        .groupBy("store_id", "category_id", "run")
        .agg(
            F.expr("min(crawl_start) AS valid_from"),
            F.expr("max_by(next_start, crawl_no) AS valid_to"),
            F.expr("max(crawl_no) - min(crawl_no) + 1 AS crawls"),
        )
    )
