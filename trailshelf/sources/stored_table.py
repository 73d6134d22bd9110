"""A Parquet table that applies each batch of upserts and deletes atomically and idempotently.

Each batch writes only its changes to a new directory, then creates an empty marker file whose name
records the commit. Readers scan only committed directories and take the latest row per key, so a run
that fails at any point leaves the previous snapshot readable. Files are never rewritten in place
or deleted. Concurrent writers are not supported.

A batch's cost scales with the rows it touches. Rows are clustered by ``slot``, a hash bucket of the
lookup columns, and lookups push a slot predicate down to the scan so Parquet skips other row groups.
Compaction only merges directories of the same tier, so a row is rewritten once per tier.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailshelf.sources.filesystem import count_entries, create_marker, list_names
from trailshelf.sources.scratch import create_empty_table

# When a tier exceeds this many directories, they are compacted into one directory in the next tier.
COMPACT_AFTER = 7
SLOTS = 65_536
ROW_GROUP_BYTES = 4 * 1024 * 1024


class _Commit(NamedTuple):
    sequence: int
    # A batch's changes are written to tier 0. A compaction supersedes the live directories of lower tiers.
    tier: int
    folder: str
    batch: str

    @classmethod
    def parse(cls, marker: str) -> _Commit:
        sequence, tier, folder, batch = marker.split(".")
        return cls(int(sequence), int(tier), folder, batch)

    def marker(self) -> str:
        return f"{self.sequence:010d}.{self.tier}.{self.folder}.{self.batch}"


class StoredTable:
    """A table at ``path`` with one row per ``key``, or an append-only table if there is no key.

    Lookups must include the columns used by ``cluster_by``, which defaults to the first column.
    ``retain`` can filter out rows that are no longer needed during compaction.

    With ``version`` columns, an upsert replaces a row only if its version is equal or higher, so
    writers do not need to read the existing row first. Versioned tables do not support deletes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        cluster_by: Sequence[Column] = (),
        retain: Callable[[DataFrame], DataFrame] = lambda df: df,
        version: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._retain = retain
        self._version = list(version)
        self._known_commits: list[_Commit] = []
        self._empty_log = create_empty_table(
            spark, f"{schema}, is_live boolean, commit_no int, slot int"
        )
        self.columns = self._empty_log.columns[:-3]
        self._slot = F.pmod(F.hash(*(cluster_by or self.columns[:1])), F.lit(SLOTS))

    def batches(self) -> set[str]:
        """Return the names of all committed batches."""
        return {commit.batch for commit in self._commits()}

    def read(self, lookup_df: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally semi-joined to ``lookup_df`` on all the lookup's columns."""
        log_df = self._scan(self._live_commits())
        if lookup_df is not None and self._known_commits:
            slots = [
                str(slot)
                for (slot,) in lookup_df.select(self._slot).distinct().collect()
            ]
            log_df = log_df.filter(f"slot IN ({', '.join(slots) or 'NULL'})").join(
                lookup_df, lookup_df.columns, "left_semi"
            )
        return self._latest(log_df).filter("is_live").select(self.columns)

    def written_by(self, batch: str) -> DataFrame:
        """Return the rows upserted by a committed batch."""
        commits = [
            commit
            for commit in self._commits()
            if (commit.tier, commit.batch) == (0, batch)
        ]
        return self._scan(commits).filter("is_live").select(self.columns)

    def superseded_folders(self) -> list[str]:
        """List the directories that no new reader or resumed batch needs, for a retention policy to delete."""
        commits = self._commits()
        live_commits = self._live_commits()
        return [
            self._folder(commit)
            for commit in commits
            if commit not in live_commits and commit.batch != commits[-1].batch
        ]

    def commit(
        self, batch: str, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``deletes``, then apply ``upserts``. No-op if ``batch`` is already committed."""
        if not re.fullmatch(r"[\w-]+", batch):
            raise ValueError(
                f"A batch name may hold only letters, digits, '_' and '-': {batch!r}"
            )
        if deletes is not None and self._version:
            raise ValueError(
                "A delete has no version; upsert a row that marks the key as gone"
            )
        if batch in self.batches():
            return
        changes_df = upserts.selectExpr(*self.columns, "true AS is_live")
        if deletes is not None:
            changes_df = changes_df.unionByName(
                deletes.selectExpr(*self._key, "false AS is_live"),
                allowMissingColumns=True,
            )
        self._append(0, batch, changes_df)
        tier = 0
        while (
            len(commits_to_compact := self._below(tier + 1, self._live_commits()))
            > COMPACT_AFTER
        ):
            tier += 1
            self._append(
                tier, batch, self._retain(self._latest(self._scan(commits_to_compact)))
            )

    def _latest(self, log_df: DataFrame) -> DataFrame:
        if not self._key:
            return log_df
        order_by = ", ".join(
            f"{name} DESC" for name in (*self._version, "commit_no", "is_live")
        )
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(self._key)} ORDER BY {order_by})"
        return (
            log_df.selectExpr("*", f"{row_number_sql} AS age")
            .filter("age = 1")
            .drop("age")
        )

    def _append(self, tier: int, batch: str, df: DataFrame) -> None:
        commit = _Commit(len(self._commits()), tier, uuid.uuid4().hex, batch)
        df = df.withColumns({"commit_no": F.lit(commit.sequence), "slot": F.lit(0)}).to(
            self._empty_log.schema
        )
        clustered_df = (
            df.withColumn("slot", self._slot)
            .hint("rebalance", "slot")
            .sortWithinPartitions("slot")
        )
        clustered_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            self._folder(commit)
        )
        create_marker(self._spark, f"{self._path}/commits/{commit.marker()}")
        self._known_commits.append(commit)

    def _commits(self) -> list[_Commit]:
        commits_dir = f"{self._path}/commits"
        if count_entries(self._spark, commits_dir) != len(self._known_commits):
            self._known_commits = list(
                map(_Commit.parse, list_names(self._spark, commits_dir))
            )
        return self._known_commits

    def _below(self, tier: int, commits: Sequence[_Commit]) -> list[_Commit]:
        """Return the commits to compact into ``tier``, except an append-only table's first (often a full backfill)."""
        return [
            commit
            for commit in commits
            if commit.tier < tier and (self._key or commit.sequence)
        ]

    def _live_commits(self) -> list[_Commit]:
        live_commits: list[_Commit] = []
        for commit in self._commits():
            superseded = self._below(commit.tier, live_commits)
            live_commits = [
                previous for previous in live_commits if previous not in superseded
            ] + [commit]
        return live_commits

    def _folder(self, commit: _Commit) -> str:
        return f"{self._path}/data/{commit.folder}"

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            return self._empty_log
        return self._spark.read.schema(self._empty_log.schema).parquet(
            *map(self._folder, commits)
        )
