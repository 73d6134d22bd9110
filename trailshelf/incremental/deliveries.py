"""Ledger mapping deliveries to batches, so that the current month can be loaded incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailshelf.functions.utc import utc_month
from trailshelf.operators.joins import join_lookup
from trailshelf.sources.scratch import materialize
from trailshelf.sources.stored_table import StoredTable


class DeliveryLedger:
    """Permanently assigns each delivery (the rows sharing a ``received_at``) to a batch.

    The assignment is committed before the batch is loaded, so a resumed batch gets exactly the
    same rows. Deliveries that arrive in the meantime go into new batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(
            spark, path, "received_at timestamp, row_count bigint, batch string"
        )

    def pending(
        self, df: DataFrame, loaded_batches: set[str]
    ) -> tuple[list[str], DataFrame]:
        """Return the unloaded batches in ``df``, oldest month first, and their rows with a ``batch`` column.

        To prevent data loss, raises ``ValueError`` if a recorded delivery has gained rows or if the
        input contains only part of an interrupted batch.
        """
        delivery_counts = materialize(
            df.groupBy("received_at").agg(F.expr("count(*) AS offered")), "deliveries"
        )
        self._record(
            delivery_counts.join(self._table.read(), "received_at", "left_anti")
        )
        batch_stats = (
            self._table.read()
            .join(delivery_counts, "received_at", "left")
            .groupBy("batch")
            .agg(
                F.expr("bool_or(offered > row_count) AS has_grown"),
                F.expr("bool_and(offered <=> row_count) AS is_whole"),
                F.expr("unix_micros(min(received_at)) AS since"),
            )
            .filter("has_grown IS NOT NULL")
            .collect()
        )
        pending = {
            stats.batch: stats.since
            for stats in batch_stats
            if stats.batch not in loaded_batches
        }
        for stats in batch_stats:
            if stats.has_grown or stats.batch in pending and not stats.is_whole:
                raise ValueError(
                    f"The deliveries of batch {stats.batch} differ from those recorded for it"
                )

        batch_lookup = (
            self._table.read().filter(F.col("batch").isin(*pending)).drop("row_count")
        )
        recent_rows = df.filter(
            f"received_at >= timestamp_micros({min(pending.values(), default=0)}L)"
        )
        return sorted(pending), join_lookup(recent_rows, batch_lookup, ["received_at"])

    def _record(self, new_deliveries: DataFrame) -> None:
        if not new_deliveries.isEmpty():
            run_id = f"run{len(self._table.batches()):06d}"
            batch = F.concat_ws(
                "-",
                F.left(utc_month("received_at").cast("string"), F.lit(7)),
                F.lit(run_id),
            )
            self._table.commit(
                run_id,
                new_deliveries.withColumns(
                    {"row_count": F.col("offered"), "batch": batch}
                ),
            )
