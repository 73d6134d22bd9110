"""Incrementally maintained store-level tables: category distributions and high-confidence categories."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailshelf.functions.utc import gap_exceeds
from trailshelf.functions.vectors import vector_sum
from trailshelf.incremental.base import MaintainedTable
from trailshelf.operators.classifier import Classifier
from trailshelf.operators.joins import salted_join
from trailshelf.operators.stores import (
    NAMED_STORE_KEYS,
    STORE_KEYS,
    get_store_categories,
    store_distribution,
    store_totals,
)
from trailshelf.operators.trails import (
    CONFIDENCE_THRESHOLD,
    TRAIL_COLUMN,
    score_usable_rows,
    aggregate_and_score_trails,
    sum_columns,
)
from trailshelf.sources.stored_table import StoredTable

_GROUP_KEYS = (*NAMED_STORE_KEYS, "class_idx")
_GROUP_SUMS = ("no_items", "weighted_confidence", "weighted_density")
_GROUP_SCHEMA = (
    "store_id bigint, store_name string, class_idx int, "
    "no_items bigint, weighted_confidence double, weighted_density double"
)
_CATEGORIES_SCHEMA = "store_id bigint, store_name string, category_id bigint, category string, probability double, sparsity double"

# Maximum duration of a single store crawl.
CRAWL_LENGTH = timedelta(hours=24)


class StoreDistributions(MaintainedTable):
    """Each store's item count and expected items per category, over all usable rows loaded so far."""

    schema = "store_id bigint, no_items bigint, expected_items array<double>"
    key = STORE_KEYS

    def summarize(self, df: DataFrame, apart: tuple[str, ...]) -> DataFrame:
        totals = store_totals(
            score_usable_rows(df, self.classifier), self.model, [*apart, "store_id"]
        )
        return totals.select(*apart, *self.table.columns)

    def merge(self, batch: str, summary: DataFrame) -> None:
        partial_totals = self.table.read(summary.select("store_id")).unionByName(
            summary
        )
        expected_items = vector_sum("expected_items", self.model.class_count).alias(
            "expected_items"
        )
        self.table.commit(
            batch,
            partial_totals.groupBy("store_id").agg(
                *sum_columns("no_items"), expected_items
            ),
        )

    def read(self) -> DataFrame:
        return store_distribution(self.table.read(), self.model)


class ConfidentCategories(MaintainedTable):
    """Each store's high-confidence categories, over all usable rows loaded so far.

    A state table stores the totals of every group, regardless of confidence. A group can therefore
    be removed from the output, and its earlier rows still count if it qualifies later.
    """

    schema = _CATEGORIES_SCHEMA
    key = (*NAMED_STORE_KEYS, "category_id")

    def __init__(self, path: str, classifier: Classifier):
        super().__init__(path, classifier)
        self._totals = StoredTable(
            self.model.spark, f"{self.folder}/totals", _GROUP_SCHEMA, _GROUP_KEYS
        )

    def summarize(self, df: DataFrame, apart: tuple[str, ...]) -> DataFrame:
        scored = aggregate_and_score_trails(
            df, self.classifier, [*apart, *NAMED_STORE_KEYS]
        )
        return store_totals(scored, self.model, [*apart, *_GROUP_KEYS]).select(
            *apart, *self._totals.columns
        )

    def merge(self, batch: str, summary: DataFrame) -> None:
        partial_totals = self._totals.read(summary.select(*_GROUP_KEYS)).unionByName(
            summary
        )
        self._totals.commit(
            batch, partial_totals.groupBy(*_GROUP_KEYS).agg(*sum_columns(*_GROUP_SUMS))
        )
        updated_totals = self._totals.written_by(batch)
        stale_keys = updated_totals.select(*NAMED_STORE_KEYS, self.model.category_id())
        self.table.commit(
            batch, get_store_categories(updated_totals, self.model), deletes=stale_keys
        )


class LatestCrawlCategories(MaintainedTable):
    """Each store's high-confidence categories, based only on its latest crawl.

    The latest crawl consists of the store's rows within ``CRAWL_LENGTH`` of the maximum ``crawled_at``
    across all its rows. A late-arriving row can shift that window slightly, so a state table stores
    totals per crawl timestamp and drops older crawls during compaction. State rows with a null
    ``class_idx`` record the end of a crawl.
    """

    schema = _CATEGORIES_SCHEMA
    key = (*NAMED_STORE_KEYS, "category_id")

    def __init__(self, path: str, classifier: Classifier):
        super().__init__(path, classifier)
        schema = f"{_GROUP_SCHEMA}, crawled_at timestamp"
        self._crawls = StoredTable(
            self.model.spark, f"{self.folder}/crawls", schema, retain=self._latest
        )

    @staticmethod
    def _latest(crawls: DataFrame) -> DataFrame:
        crawl_ends = crawls.groupBy("store_id").agg(
            F.expr("max(crawled_at) AS crawl_end")
        )
        is_superseded = gap_exceeds(
            CRAWL_LENGTH, later="crawl_end", earlier="crawled_at"
        )
        return salted_join(crawls, crawl_ends, STORE_KEYS).filter(~is_superseded)

    def summarize(self, df: DataFrame, apart: tuple[str, ...]) -> DataFrame:
        valid_rows = df.filter("store_id IS NOT NULL AND crawled_at IS NOT NULL")
        crawl_ends = valid_rows.groupBy(*apart, "store_id").agg(
            F.expr("max(crawled_at) AS crawled_at")
        )
        group_cols = [*apart, *_GROUP_KEYS, "crawled_at"]
        totals = store_totals(
            score_usable_rows(valid_rows, self.classifier), self.model, group_cols
        ).select(*group_cols, *_GROUP_SUMS)
        return totals.unionByName(crawl_ends, allowMissingColumns=True)

    def merge(self, batch: str, summary: DataFrame) -> None:
        self._crawls.commit(batch, summary)
        affected_stores = summary.filter("class_idx IS NULL").select("store_id")
        latest_crawls = self._latest(self._crawls.read(affected_stores)).filter(
            "class_idx IS NOT NULL"
        )
        totals = latest_crawls.groupBy(*_GROUP_KEYS).agg(*sum_columns(*_GROUP_SUMS))
        self.table.commit(
            batch,
            get_store_categories(totals, self.model),
            deletes=self.table.read(affected_stores),
        )


class FirstSightings(MaintainedTable):
    """The timestamp and trail of the first high-confidence observation for each store and category.

    ``added_later`` flags categories that were not part of the store's first crawl.
    """

    schema = "store_id bigint, category_id bigint, first_seen timestamp, bread_crumbs string, added_later boolean"
    key = ("store_id", "category_id")

    @staticmethod
    def _earliest(observations: DataFrame, group_cols: tuple[str, ...]) -> DataFrame:
        earliest = observations.groupBy(*group_cols).agg(
            F.expr("min(struct(first_seen, bread_crumbs)) AS earliest")
        )
        return earliest.select(*group_cols, "earliest.*")

    def summarize(self, df: DataFrame, apart: tuple[str, ...]) -> DataFrame:
        observations = (
            score_usable_rows(df.filter("crawled_at IS NOT NULL"), self.classifier)
            .filter(f"confidence > {CONFIDENCE_THRESHOLD}d")
            .select(
                *apart,
                "store_id",
                self.model.category_id(),
                F.expr("crawled_at AS first_seen"),
                TRAIL_COLUMN,
            )
        )
        return self._earliest(observations, (*apart, *self.key))

    def merge(self, batch: str, summary: DataFrame) -> None:
        # An earlier observation of one category can change added_later for all of the store's other categories.
        existing = self.table.read(summary.select("store_id")).drop("added_later")
        store_start_sql = "min(first_seen) OVER (PARTITION BY store_id)"
        added_later = gap_exceeds(
            CRAWL_LENGTH, later="first_seen", earlier=store_start_sql
        )
        first_observations = self._earliest(existing.unionByName(summary), self.key)
        self.table.commit(
            batch, first_observations.withColumn("added_later", added_later)
        )
