"""Detect benchmark contamination in training documents by joining on winnowed fingerprints.

Both sides are winnowed and joined on fingerprint. Each match is expanded to its surrounding
windows, which are compared word for word. This finds every shared window, and a hash collision
adds work but never causes a false positive.

A fixed-size bitmap of the benchmark fingerprints filters out most non-matches during the corpus
scan. A larger benchmark only increases the number of non-matches that reach the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailshelf.llm.expressions import let
from trailshelf.llm.winnowing import WinnowedFingerprints, WordSequences
from trailshelf.llm.workers import (
    BroadcastModel,
    to_list_array,
    map_text_blocks,
    to_struct_array,
)
from trailshelf.operators.joins import join_lookup
from trailshelf.sources.scratch import materialize, materialize_with_metric

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

BITMAP_BITS = 1 << 27
_WINNOWED_SCHEMA = "n_words bigint, anchors array<struct<fingerprint: bigint, width: int, start: int, passage: string>>"


def _winnow_texts(
    select_anchors: Callable[[WordSequences], Iterable[WinnowedFingerprints]],
) -> Column:
    """Return a struct column of each text's ``n_words`` and selected ``anchors``, whose ``start`` is a word offset."""

    def winnow_block(texts: pa.Array) -> pa.Array:
        words = WordSequences(texts)
        anchors = WinnowedFingerprints(
            *np.hstack(
                [
                    np.empty((len(WinnowedFingerprints._fields), 0), np.int64),
                    *select_anchors(words),
                ]
            )
        )
        anchors = anchors.select(np.argsort(anchors.first, kind="stable"))
        anchor_structs = to_struct_array(
            fingerprint=anchors.fingerprint,
            width=anchors.width.astype(np.int32),
            start=(anchors.first - words.bounds[words.owners[anchors.first]]).astype(
                np.int32
            ),
            passage=words.passages(anchors),
        )
        anchors_by_text = to_list_array(
            anchors.first.searchsorted(words.bounds), anchor_structs
        )
        return to_struct_array(n_words=np.diff(words.bounds), anchors=anchors_by_text)

    return map_text_blocks(winnow_block, "text", _WINNOWED_SCHEMA).alias("winnowed")


def _expand_anchors_to_windows(anchors: DataFrame) -> DataFrame:
    """Explode each anchor into one row per surrounding window, with its ``start`` offset and text (``wording``)."""
    return (
        anchors.withColumn("words", F.split("passage", " "))
        .withColumn("shift", F.expr("explode(sequence(0, size(words) - width))"))
        .withColumn(
            "wording", F.expr("array_join(slice(words, shift + 1, width), ' ')")
        )
        .withColumn("start", F.expr("start + shift"))
        .drop("passage", "words", "shift")
    )


def _benchmark_anchors(benchmark: DataFrame, window_words: int) -> DataFrame:
    def select_anchors(words: WordSequences) -> Iterator[WinnowedFingerprints]:
        widths = np.minimum(np.diff(words.bounds), window_words)
        for width in np.unique(widths[widths > 0]).tolist():
            anchors = words.winnow(width)
            yield anchors.select(widths[words.owners[anchors.first]] == width)

    winnowed = benchmark.select(
        F.expr("string(item_id) AS item_id"), _winnow_texts(select_anchors)
    )
    return winnowed.select("item_id", F.inline_outer("winnowed.anchors")).filter(
        "width IS NOT NULL"
    )


def _build_bitmap(anchors: DataFrame) -> np.ndarray:
    """Build a bitmap of ``BITMAP_BITS`` bits in 64-bit cells, indexed by the low bits of each fingerprint."""
    cell = F.expr(f"shiftright(fingerprint & {BITMAP_BITS - 1}, 6) AS cell")
    nonzero_cells = (
        anchors.groupBy(cell)
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap


def _scan(docs: DataFrame, widths: list[int], bitmap: np.ndarray) -> DataFrame:
    """Materialize ``row_no, doc_id, n_words, anchors``, keeping only the anchors that pass the bitmap filter."""
    broadcast_bitmap = BroadcastModel(docs.sparkSession, bitmap)

    def select_anchors(words: WordSequences) -> Iterator[WinnowedFingerprints]:
        for width in widths:
            anchors = words.winnow(width)
            cells = broadcast_bitmap.get()[
                (anchors.fingerprint & (BITMAP_BITS - 1)) >> 6
            ]
            yield anchors.select(
                np.flatnonzero((cells >> (anchors.fingerprint & 63)) & 1)
            )

    winnowed = docs.select("doc_id", _winnow_texts(select_anchors)).select(
        "doc_id", "winnowed.*"
    )
    return materialize(
        winnowed.withColumn("row_no", F.monotonically_increasing_id()),
        "winnowed-documents",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, spans, item_ids, contaminated`` for every row of ``docs``.

    ``benchmark`` has columns ``item_id, text``. A window is ``window_words`` consecutive words of an
    item, or the whole item if it is shorter. A word is a hit if it lies in any occurrence of a window,
    and ``spans`` are the ``start:end`` ranges of consecutive hits. ``item_ids`` lists the matched items,
    sorted as strings. A document is contaminated if it has hits and they cover at least
    ``min_percent`` percent of its words.

    Full texts are read once and never shuffled. Null and empty texts have no words, on either side.
    Items that share a window are all listed, with ids deduplicated; an item with a null id produces
    hits but is not listed. Null and duplicate document ids are preserved, each row with its own result.
    Other columns are ignored. Empty ``docs`` produces no rows, and an empty benchmark produces no hits.
    """
    test_anchors = _benchmark_anchors(benchmark, window_words)
    test_anchors, widths = materialize_with_metric(
        test_anchors, "benchmark-anchors", "collect_set(width)"
    )
    scanned = _scan(docs, sorted(widths), _build_bitmap(test_anchors))

    test_fingerprints = test_anchors.select("fingerprint").distinct()
    hits = join_lookup(
        scanned.select("row_no", F.inline("anchors")),
        test_fingerprints,
        ["fingerprint"],
        "left_semi",
    )
    test_windows = (
        _expand_anchors_to_windows(test_anchors)
        .select("fingerprint", "wording", "item_id")
        .distinct()
    )
    matched_windows = join_lookup(
        _expand_anchors_to_windows(hits), test_windows, ["fingerprint", "wording"]
    )

    spans_sql = let(
        "zip_with(firsts, lasts, (first, last) -> named_struct('start', first, 'end', last + 1))",
        hit="sort_array(array_distinct(flatten(transform(windows, w -> sequence(w.start, w.start + w.width - 1)))))",
        firsts="filter(hit, (word, place) -> NOT get(hit, place - 1) <=> word - 1)",
        lasts="filter(hit, (word, place) -> NOT get(hit, place + 1) <=> word + 1)",
    )
    matches_by_row = (
        matched_windows.groupBy("row_no")
        .agg(
            F.expr("collect_set(struct(start, width)) AS windows"),
            F.expr("collect_set(item_id) AS item_ids"),
        )
        .selectExpr(
            "row_no", f"{spans_sql} AS spans", "sort_array(item_ids) AS item_ids"
        )
    )
    return (
        scanned.join(matches_by_row, "row_no", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .withColumn(
            "n_hit",
            F.expr(
                "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
            ),
        )
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"),
        )
        .select("doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated")
    )
