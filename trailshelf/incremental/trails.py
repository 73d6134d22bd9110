"""Incrementally maintained trail-level tables: scores, latest state and observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailshelf.functions.utc import utc_day, utc_month
from trailshelf.incremental.base import MaintainedTable
from trailshelf.operators.ranking import top_per_group
from trailshelf.operators.stores import NAMED_STORE_KEYS
from trailshelf.operators.trails import (
    IS_COMPLETE,
    TRAIL_COLUMN,
    drop_empty_text,
    score_usable_rows,
)
from trailshelf.sources.scratch import materialize


class TrailScores(MaintainedTable):
    """The predicted category of every distinct non-empty trail. Only new trails are scored.

    ``first_month`` is the earliest month in which the trail was received, regardless of batch order.
    """

    schema = "bread_crumbs string, first_month date, category_id bigint, probability double, density double"
    key = (TRAIL_COLUMN,)

    def summarize(self, df: DataFrame, apart: tuple[str, ...]) -> DataFrame:
        first_seen_cols = [*apart, "first_month"]
        rows_with_month = drop_empty_text(df).withColumn(
            "first_month", utc_month("received_at")
        )
        trails = materialize(
            rows_with_month.groupBy(TRAIL_COLUMN).agg(
                *(F.min(name).alias(name) for name in first_seen_cols)
            ),
            "trails",
        )
        existing = self.table.read(trails.select(TRAIL_COLUMN)).withColumnRenamed(
            "first_month", "known_since"
        )
        new_trails = materialize(
            trails.join(existing, TRAIL_COLUMN, "left_anti"), "unseen-trails"
        )
        scored = self.classifier.score_distinct(
            new_trails, TRAIL_COLUMN, first_seen_cols
        ).select(
            TRAIL_COLUMN,
            *first_seen_cols,
            self.model.category_id(),
            F.expr("confidence AS probability"),
            "density",
        )
        return scored.unionByName(
            trails.join(existing, TRAIL_COLUMN)
            .filter("first_month < known_since")
            .drop("known_since")
        )

    def merge(self, batch: str, summary: DataFrame) -> None:
        self.table.commit(batch, summary)


class LiveTrails(MaintainedTable):
    """The latest classified observation for each store and trail, excluding deleted trails.

    A trail is deleted when its latest observation has no items. That observation is kept as a
    tombstone, hidden from readers, so that an older, late-arriving row cannot restore the trail.
    """

    schema = (
        "store_id bigint, bread_crumbs string, store_name string, no_items bigint, crawled_at timestamp, "
        "category_id bigint, confidence double, received_at timestamp"
    )
    key = ("store_id", TRAIL_COLUMN)
    version = ("crawled_at", "received_at", "no_items", "store_name")

    def summarize(self, df: DataFrame, apart: tuple[str, ...]) -> DataFrame:
        valid_rows = drop_empty_text(
            df.filter(
                f"{IS_COMPLETE} AND crawled_at IS NOT NULL AND received_at IS NOT NULL"
            )
        )
        scored = self.classifier.score_rows(valid_rows, TRAIL_COLUMN).select(
            "*", self.model.category_id()
        )
        prediction_cols = {
            name: F.expr(f"if(density > 0, {name}, NULL)")
            for name in ("category_id", "confidence")
        }
        observations = scored.withColumns(prediction_cols).select(
            *apart, *self.table.columns
        )
        return top_per_group(
            observations, (*apart, *self.key), list(map(F.desc, self.version)), 1, "age"
        ).drop("age")

    def merge(self, batch: str, summary: DataFrame) -> None:
        self.table.commit(batch, summary)

    def read(self) -> DataFrame:
        return self.table.read().filter("no_items > 0").drop("received_at")


class Observations(MaintainedTable):
    """All usable rows with a crawl timestamp, classified and deduplicated across deliveries.

    The table itself is the deduplication state, so no watermark is needed and late rows are never dropped.
    """

    schema = (
        "store_id bigint, store_name string, bread_crumbs string, no_items bigint, crawled_at timestamp, "
        "category_id bigint, confidence double"
    )
    _identity = (*NAMED_STORE_KEYS, TRAIL_COLUMN, "no_items", "crawled_at")

    def cluster_by(self) -> list[Column]:
        return [F.col("store_id"), utc_day("crawled_at")]

    def summarize(self, df: DataFrame, apart: tuple[str, ...]) -> DataFrame:
        scored = score_usable_rows(df.filter("crawled_at IS NOT NULL"), self.classifier)
        return scored.select(
            *apart, *self._identity, self.model.category_id(), "confidence"
        ).distinct()

    def merge(self, batch: str, summary: DataFrame) -> None:
        existing = self.table.read(summary.select(*self._identity))
        self.table.commit(
            batch, summary.join(existing, list(self._identity), "left_anti")
        )
