"""Helpers for running vectorized text functions in Spark's Python workers with bounded memory."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from trailshelf.llm.text_blocks import iter_blocks

# Small blocks keep NumPy's temporary arrays in the CPU cache.
SMALL_BLOCK_BYTES = 256 * 1024
# Large blocks suit code that runs once per distinct word or n-gram in a block.
LARGE_BLOCK_BYTES = 4 * 1024 * 1024


def sanitize_text(text_col: Column | str) -> Column:
    """Cast to string, convert nulls to empty strings and replace invalid UTF-8."""
    text_col = F.col(text_col) if isinstance(text_col, str) else text_col
    return F.make_valid_utf8(F.coalesce(text_col.cast("string"), F.lit("")))


def map_text_blocks(
    kernel: Callable[[pa.Array], pa.Array],
    text_col: Column | str,
    result_type: str,
    block_bytes: int = SMALL_BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to blocks of ``sanitize_text`` output. It must return one value per text.

    Task memory scales with ``block_bytes`` or the longest text, whichever is larger.
    """

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(block) for block in iter_blocks(texts, block_bytes)]
        )

    return F.arrow_udf(apply_kernel, result_type)(sanitize_text(text_col))


def to_struct_array(**fields: Any) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class BroadcastModel:
    """A model of bounded size, broadcast once and deserialized once per Python worker.

    The deserialized instance persists across tasks, so its caches are reused.
    """

    def __init__(self, spark: SparkSession, model: Any):
        self._parcel = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(model)}
        )

    def get(self) -> Any:
        """Return this worker's model instance, deserializing it on first use."""
        payload = self._parcel.value
        if "model" not in payload:
            payload["model"] = cloudpickle.loads(payload["packed"])
        return payload["model"]

    def discard(self) -> None:
        """Destroy the broadcast variable. Queries that depend on it must not run afterwards."""
        self._parcel.destroy()


class WordCache:
    """Memoizes an expensive function per distinct word, caching up to ``max_bytes`` of results.

    When full, it evicts the most recently added words, which tend to be the rarest.
    """

    def __init__(self, max_bytes: int = 48 * 1024 * 1024):
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._results: list[pa.Array] = []

    def apply(self, func: Callable[[pa.Array], pa.Array], words: pa.Array) -> pa.Array:
        """Return ``func(words)``, computing only cache misses. ``func`` must be element-wise."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        matches = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(matches >= 0)
        result_idx = np.full(len(distinct_words), -1)
        result_idx[matches[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(result_idx < 0)
        result_idx[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = distinct_words.take(cache_misses)
        all_words = pa.concat_arrays([self._words, new_words])
        results = pa.concat_arrays([*self._results, func(new_words)])
        num_retained = (
            len(all_words)
            if all_words.nbytes + results.nbytes <= self._max_bytes
            else len(self._words) * 3 // 4
        )
        self._words, self._results = all_words[:num_retained], [results[:num_retained]]
        return results.take(result_idx[encoded.indices.to_numpy()])
