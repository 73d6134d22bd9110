"""Test decontamination against a brute-force search for every n-gram at every position."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.examples import create_df
from tests.llm.texts import (
    BENCHMARK_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sorted_ids,
    make_edge_case_docs,
    prose,
    to_string_array,
)
from trailshelf.llm import decontamination
from trailshelf.llm.decontamination import find_contamination
from trailshelf.llm.winnowing import WordSequences
from trailshelf.settings import BROADCAST_LIMIT, ROWS_PER_SALT

WORD_LISTS = st.lists(st.sampled_from("abc"), max_size=20)


def words_of(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(texts: list, items: list) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    results = []
    for words in map(words_of, texts):
        windows = itertools.product(range(len(words)), range(1, 14))
        ngrams = [
            (start, tuple(words[start : start + width])) for start, width in windows
        ]
        hits = [(start, ngram) for start, ngram in ngrams if ngram in item_ids_by_ngram]
        hit_positions = sorted(
            {start + offset for start, ngram in hits for offset in range(len(ngram))}
        )
        item_ids = sorted(
            {
                str(item_id)
                for _, ngram in hits
                for item_id in item_ids_by_ngram[ngram]
                if item_id is not None
            }
        )
        results.append(
            (
                len(words),
                len(hit_positions),
                hit_positions,
                item_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


@given(WORD_LISTS, WORD_LISTS.filter(len), WORD_LISTS)
def test_window_fingerprint_is_independent_of_context(prefix, window, suffix):
    (fingerprint,) = (
        WordSequences(to_string_array([" ".join(window)]))
        .winnow(len(window))
        .fingerprint
    )
    anchors = WordSequences(
        to_string_array([" ".join(prefix + window + suffix)])
    ).winnow(len(window))
    assert (
        fingerprint
        in anchors.fingerprint[
            (anchors.first <= len(prefix)) & (anchors.end >= len(prefix + window))
        ]
    )


def test_winnowing_selects_about_a_quarter_of_positions():
    assert len(
        WordSequences(to_string_array([prose(1, 4000)])).winnow(13).first
    ) == pytest.approx(1000, rel=0.1)


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_results_match_brute_force(spark, configure, monkeypatch, as_if_huge):
    if as_if_huge:
        configure(BROADCAST_LIMIT.key, 0)
        configure(ROWS_PER_SALT.key, 5)
        monkeypatch.setattr(decontamination, "BITMAP_BITS", 64)
    rng = random.Random(7)
    items = [(n, prose(n, rng.choice([2, 5, 12, 13, 14, 40]), "bb")) for n in range(30)]
    items += [(30, items[0][1]), (30, "Ünique"), (31, "again " * 15)]
    items += [(None, prose(40, 20, "bb")), (32, None), (33, "?!")]
    texts = [
        "again " * 12,
        "Again, " * 40,
        "ünique",
        "ÜNIQUE_" + "x " * 19,
        "Ünique " + "x " * 20,
    ]
    for seed in range(150):
        sources = [(text or "").split() for _, text in rng.sample(items, 2)]
        excerpts = [
            words[rng.randrange(3) :][: rng.randint(10, 50)] for words in sources
        ]
        texts.append(
            f"{prose(seed, seed % 7)} {'--'.join(excerpts[0])} {prose(seed, 3 * seed)}\n{' '.join(excerpts[1])}"
        )

    results = sorted(
        find_contamination(
            documents(spark, texts), create_df(spark, items, BENCHMARK_SCHEMA)
        ).collect()
    )
    assert [
        (
            row.n_words,
            row.n_hit,
            [position for span in row.spans for position in range(*span)],
            row.item_ids,
            row.contaminated,
        )
        for row in results
    ] == brute_force_contamination(texts, items)
    assert [row.contaminated for row in results[:5]] == [
        False,
        True,
        False,
        True,
        False,
    ]


def test_handles_edge_cases_and_empty_input(spark):
    benchmark_df = create_df(
        spark, [(1, prose(4)), (2, " ".join(LONG_TEXT.split()[-20:]))], BENCHMARK_SCHEMA
    )
    results = find_contamination(make_edge_case_docs(spark), benchmark_df).collect()
    assert sorted_ids(results) == sorted_ids(EDGE_CASE_ROWS)
    assert sorted_ids(row for row in results if row.n_words == 0) == [None, 1, 2, 3]
    assert sorted(
        (row.doc_id, row.n_hit, row.contaminated) for row in results if row.n_hit
    ) == [*[(4, 60, True), (4, 60, True), (6, 60, True), (7, 20, False)]]
    assert find_contamination(make_edge_case_docs(spark, []), benchmark_df).isEmpty()
    assert {
        row.n_hit
        for row in find_contamination(
            make_edge_case_docs(spark), benchmark_df.limit(0)
        ).collect()
    } == {0}
