"""Incrementally maintained crawl activity tables: daily totals and sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailshelf.functions.utc import gap_exceeds, time_bucket, utc_day
from trailshelf.functions.vectors import index_of_max, sum_by_index, vector_sum
from trailshelf.incremental.base import MaintainedTable
from trailshelf.operators.trails import (
    IS_COMPLETE,
    TRAIL_COLUMN,
    score_usable_rows,
    sum_columns,
)

# A row is late if it is received more than this long after it was crawled.
LATENESS_THRESHOLD = timedelta(hours=72)
# An inactivity gap longer than this starts a new crawl session.
SESSION_GAP = timedelta(minutes=30)


class DailyCategoryItems(MaintainedTable):
    """Row count, item count and mean confidence per UTC crawl day and category, with late rows counted separately."""

    schema = (
        "crawl_day date, category_id bigint, row_count bigint, no_items bigint, weighted_confidence double, "
        "late_rows bigint, late_items bigint"
    )
    key = ("crawl_day", "category_id")

    def summarize(self, df: DataFrame, apart: tuple[str, ...]) -> DataFrame:
        is_late = gap_exceeds(
            LATENESS_THRESHOLD, later="received_at", earlier="crawled_at"
        )
        dated_df = df.filter("crawled_at IS NOT NULL").withColumns(
            {"crawl_day": utc_day("crawled_at"), "late": is_late}
        )
        return (
            score_usable_rows(dated_df, self.classifier)
            .groupBy(*apart, "crawl_day", self.model.category_id())
            .agg(
                F.expr("sum(if(late, 0, row_count)) AS row_count"),
                F.expr("sum(if(late, 0, no_items)) AS no_items"),
                F.expr(
                    "sum(if(late, 0, no_items * confidence)) AS weighted_confidence"
                ),
                F.expr("sum(if(late, row_count, 0)) AS late_rows"),
                F.expr("sum(if(late, no_items, 0)) AS late_items"),
            )
        )

    def merge(self, batch_id: str, summary_df: DataFrame) -> None:
        union_df = self.table.read(summary_df.select(*self.key)).unionByName(summary_df)
        self.table.commit(
            batch_id,
            union_df.groupBy(*self.key).agg(
                *sum_columns(*union_df.drop(*self.key).columns)
            ),
        )

    def read(self) -> DataFrame:
        probability = "try_divide(weighted_confidence, no_items) AS probability"
        return self.table.read().selectExpr(
            *self.key, "row_count", "no_items", probability, "late_rows", "late_items"
        )


class CrawlSessions(MaintainedTable):
    """Crawl sessions per store, with their row count, usable item count and top category.

    A late-arriving row can extend or merge sessions of any age. Rows in the same ``SESSION_GAP`` time
    bucket always belong to the same session, so they are pre-aggregated. The sessionization window
    then processes a store's non-empty buckets instead of its individual rows.
    """

    schema = "store_id bigint, session_start timestamp, session_end timestamp, row_count bigint, class_items array<bigint>"
    key = ("store_id", "session_start")

    def summarize(self, df: DataFrame, apart: tuple[str, ...]) -> DataFrame:
        usable_class_idx = F.expr(
            f"if({IS_COMPLETE} AND no_items > 0 AND density > 0, class_idx, NULL)"
        )
        return (
            self.classifier.score_rows(
                df.filter("store_id IS NOT NULL AND crawled_at IS NOT NULL"),
                TRAIL_COLUMN,
            )
            .withColumn("kept_class", usable_class_idx)
            .groupBy(
                *apart, "store_id", time_bucket("crawled_at", SESSION_GAP).alias("slot")
            )
            .agg(
                F.expr("min(crawled_at) AS session_start"),
                F.expr("max(crawled_at) AS session_end"),
                F.expr("count(*) AS row_count"),
                sum_by_index("no_items", "kept_class", self.model.class_count).alias(
                    "class_items"
                ),
            )
            .drop("slot")
        )

    def merge(self, batch_id: str, summary_df: DataFrame) -> None:
        existing_df = self.table.read(summary_df.select("store_id"))
        window_spec = "PARTITION BY store_id ORDER BY session_start"
        max_previous_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        sessions_df = (
            existing_df.unionByName(summary_df)
            .withColumn(
                "follows_pause",
                gap_exceeds(
                    SESSION_GAP, later="session_start", earlier=max_previous_end
                ),
            )
            .selectExpr(
                "*", f"count_if(follows_pause) OVER ({window_spec}) AS session_no"
            )
            .groupBy("store_id", "session_no")
            .agg(
                F.expr("min(session_start) AS session_start"),
                F.expr("max(session_end) AS session_end"),
                *sum_columns("row_count"),
                vector_sum("class_items", self.model.class_count).alias("class_items"),
            )
        )
        self.table.commit(batch_id, sessions_df, deletes=existing_df)

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .withColumn(
                "kept_items",
                F.expr("aggregate(class_items, 0L, (total, items) -> total + items)"),
            )
            .withColumn(
                "category_id", self.model.category_id(index_of_max("class_items"))
            )
            .drop("class_items")
        )
