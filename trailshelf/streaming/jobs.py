"""Structured Streaming jobs with exactly-once semantics.

Scoring aggregates per text, and a streaming plan cannot chain another stateful operator after that,
so each micro-batch is processed with the batch operators. Spark's checkpoint determines each batch's
contents and writes are idempotent per batch, so a restart neither loses nor double-counts rows.
State is persisted in tables instead of relying on watermarks, because rows can arrive months late.

Both jobs process all available files and then stop, or keep running if given an ``interval``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trailshelf.incremental.base import MaintainedTable
from trailshelf.operators.classifier import Classifier
from trailshelf.operators.trails import score_usable_rows, build_trail_predictions
from trailshelf.sources.exports import (
    get_invalid_lines,
    parse_and_materialize,
    get_valid_trails,
)
from trailshelf.sources.results import write_json_gzip
from trailshelf.sources.scratch import scratch_scope


def _start_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch_with_cleanup)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint)
    )


def maintain(
    table: MaintainedTable, trails_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Stream trail rows into a maintained table, storing the checkpoint in the table's directory."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.load(f"stream-{batch_id}", batch_df)

    return _start_query(trails_df, load_batch, f"{table.folder}/checkpoint", interval)


def classify_exports(
    lines: DataFrame,
    classifier: Classifier,
    predictions_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the predictions for a stream of export lines, and quarantine the invalid lines.

    Each batch writes gzipped JSON Lines to its own subdirectory in both output directories, which
    is only overwritten by a retry of that batch. The subdirectory name includes the checkpoint's
    query ID, so a stream with a new checkpoint starts from its own first input file and appends to
    the output of earlier streams.
    """

    @cache
    def get_query_id() -> str:
        return (
            lines.sparkSession.read.json(f"{checkpoint}/metadata", "id string")
            .first()
            .id
        )

    def classify_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_subdir = f"{get_query_id()}-{batch_id:010d}"
        parsed_df = parse_and_materialize(batch_df)
        predictions_df = build_trail_predictions(
            score_usable_rows(get_valid_trails(parsed_df), classifier), classifier.model
        )
        write_json_gzip(
            get_invalid_lines(parsed_df), f"{quarantine_dir}/{batch_subdir}"
        )
        write_json_gzip(predictions_df, f"{predictions_dir}/{batch_subdir}")

    return _start_query(lines, classify_batch, checkpoint, interval)
