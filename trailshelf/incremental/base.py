"""Base class for incrementally maintained tables, with idempotent and resumable batch loads."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame

from trailshelf.incremental.deliveries import DeliveryLedger
from trailshelf.operators.classifier import Classifier
from trailshelf.sources.scratch import materialize, release
from trailshelf.sources.stored_table import StoredTable

# Included in the table's directory name so that files in an older layout are never misread.
LAYOUT_VERSION = 2


class MaintainedTable(ABC):
    """A table updated incrementally from batches of trail rows, without rescoring earlier batches.

    Subclasses implement ``summarize`` to aggregate new rows and ``merge`` to apply a summary to the
    stored table. The result must not depend on how rows are batched or ordered.

    The table is stored in a subdirectory of ``path`` named after the classifier's fingerprint. A
    different model or dictionary therefore starts from an empty table, and scores are never mixed.
    """

    schema: ClassVar[str]
    key: ClassVar[tuple[str, ...]] = ()
    version: ClassVar[tuple[str, ...]] = ()

    def __init__(self, path: str, classifier: Classifier):
        self.classifier = classifier
        self.model = classifier.model
        self.folder = f"{path}/{classifier.fingerprint}-{LAYOUT_VERSION}"
        self.table = StoredTable(
            self.model.spark,
            f"{self.folder}/table",
            self.schema,
            self.key,
            self.cluster_by(),
            version=self.version,
        )

    def cluster_by(self) -> list[Column]:
        """Return clustering expressions that co-locate the rows a batch updates. Empty means the first column."""
        return []

    @abstractmethod
    def summarize(self, df: DataFrame, apart: tuple[str, ...]) -> DataFrame:
        """Score and aggregate new rows, also grouping by the batch identifier columns in ``apart``."""

    @abstractmethod
    def merge(self, batch_id: str, summary_df: DataFrame) -> None:
        """Commit one batch's summary. When writing several tables, commit to ``self.table`` last."""

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    def load(self, batch_id: str, df: DataFrame) -> None:
        """Summarize and merge ``df``, unless ``batch_id`` has already been committed."""
        if batch_id not in self.table.batches():
            self.merge(batch_id, materialize(self.summarize(df, apart=()), "summary"))

    def load_months(self, df: DataFrame) -> None:
        """Load pending deliveries as one batch per UTC month, oldest first.

        A month may be incomplete; its remaining deliveries form another batch in a later run. Pending
        batches are scored together, so a backfill does not rescan the input for each batch.
        """
        ledger = DeliveryLedger(self.model.spark, f"{self.folder}/deliveries")
        batch_ids, pending_df = ledger.pending(df, self.table.batches())
        if not batch_ids:
            return
        summaries_df = materialize(
            self.summarize(pending_df, apart=("batch",)),
            "summaries",
            partition_by="batch",
        )
        for batch_id in batch_ids:
            self.merge(
                batch_id, summaries_df.filter(f"batch = '{batch_id}'").drop("batch")
            )
        release(summaries_df)
