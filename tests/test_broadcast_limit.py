"""Tests that broadcast tables fit in the driver's JVM heap, where Spark builds them."""

from __future__ import annotations

from trailshelf.operators.joins import materialize_lookup
from trailshelf.settings import BROADCAST_LIMIT


def test_table_too_large_for_heap_is_not_broadcast_regardless_of_limit(
    spark, configure
):
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    configure(BROADCAST_LIMIT.key, heap_bytes)
    assert materialize_lookup(
        spark.range(10).selectExpr("repeat('x', 1000) AS text"), "small"
    ).is_small
    large_df = spark.range(heap_bytes // 8 // 1000).selectExpr(
        "repeat('x', 1000) AS text"
    )
    assert not materialize_lookup(large_df, "large").is_small
