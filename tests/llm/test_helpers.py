"""Test the array helpers against plain Python equivalents."""

from __future__ import annotations

import re

import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import to_string_array
from trailshelf.llm.text_blocks import TextBlock, build_byte_class_table, iter_blocks
from trailshelf.llm.workers import WordCache, map_text_blocks

TEXTS = st.lists(st.text("ab1 é", max_size=12), max_size=8)


@given(TEXTS, st.integers(1, 30))
def test_blocks_contain_each_text_once_and_respect_size_limit(texts, max_bytes):
    blocks = [
        block.to_pylist() for block in iter_blocks(to_string_array(texts), max_bytes)
    ]
    assert sum(blocks, []) == texts
    assert all(
        len(block) == 1 or len("".join(block).encode()) <= max_bytes for block in blocks
    )


@given(TEXTS)
def test_runs_respect_text_boundaries_and_hash_by_content(texts):
    block = TextBlock.of(to_string_array(["sliced off", *texts])[1:])
    runs = block.runs(build_byte_class_table(rb"[a-z\x80-\xff]", rb"\d"))
    words = [
        block.data[start:end].tobytes().decode()
        for start, end in zip(runs.starts, runs.ends)
    ]
    assert [words[start:end] for start, end in zip(runs.bounds, runs.bounds[1:])] == [
        re.findall(r"[abé]+|\d+", text) for text in texts
    ]
    hashes = block.hashes(runs).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


@given(st.lists(TEXTS, max_size=6), st.sampled_from([0, 100, 10_000]))
def test_word_cache_preserves_results_and_avoids_recomputation_within_capacity(
    batches, max_bytes
):
    cache, computed_words = WordCache(max_bytes), []

    def compute_lengths(words):
        computed_words.extend(words.to_pylist())
        return pc.utf8_length(words)

    for words in batches:
        assert cache.apply(
            compute_lengths, TextBlock.of(to_string_array(words)).to_arrow()
        ).to_pylist() == list(map(len, words))
    assert max_bytes < 10_000 or len(computed_words) == len(set(computed_words))


def test_map_text_blocks_sanitizes_nulls_and_invalid_utf8(spark):
    # The second text is deliberately invalid UTF-8.
    texts_df = spark.sql("SELECT explode(array(NULL, string(X'61FF62'))) AS text")
    assert [
        text
        for (text,) in texts_df.select(
            map_text_blocks(pc.utf8_upper, "text", "string")
        ).collect()
    ] == ["", "A�B"]
