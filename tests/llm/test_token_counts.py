"""Tests for token counts: encoding against the tokenizer libraries on whole texts, and caching across runs."""

from __future__ import annotations

import json
import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparing import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_docs,
    prose,
    to_string_array,
)
from trailshelf.llm.token_counts import count_tokens
from trailshelf.llm.tokenizing import Encoder, resolve_vocabulary_path

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def reference_token_ids(path: str, texts: list[str]) -> list[list[int]]:
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(texts)
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def generate_edge_case_texts() -> list[str]:
    rng = random.Random(5)
    fragments = [" "] * 8 + [
        "word",
        "Éa",
        "ΟΣ",
        "İ",
        "'s",
        "'",
        "12",
        "!?",
        "😀",
        "日本",
        "é",
        "́",
        "\0",
        "à",
    ]
    fragments += [
        "\n",
        "\t",
        "\r",
        "\x1c",
        "\x85",
        " ",
        " ",
        "　",
        "<|endoftext|>",
        "<|startoftext|>",
    ]
    fragments += ["WORD", "'S", ",", ".", "J\u030c", "<|ENDOFTEXT|>"]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
def test_token_ids_match_library_with_cold_and_warm_word_cache(name):
    encoder = Encoder(resolve_vocabulary_path(name))
    texts = generate_edge_case_texts()
    for batch in ([""], texts[:2000], texts[1000:]):
        assert encoder.encode(
            to_string_array(batch)
        ).to_pylist() == reference_token_ids(resolve_vocabulary_path(name), batch)


def test_encodes_whole_texts_when_tokens_can_span_words(tmp_path):
    spec = json.loads(Path(resolve_vocabulary_path(BYTES)).read_text(encoding="utf-8"))
    spec["pre_tokenizer"]["use_regex"] = False
    spec["model"] |= {"vocab": {"a": 0, "Ġ": 1, "aĠ": 2}, "merges": ["a Ġ"]}
    path = tmp_path / "spanning.json"
    path.write_text(json.dumps(spec | {"added_tokens": []}), encoding="utf-8")
    assert Encoder(str(path)).encode(to_string_array(["a a a"])).to_pylist() == [
        [2, 2, 0]
    ]


def test_encodes_only_distinct_cache_misses_per_vocabulary(spark, tmp_path):
    def verify_and_count_misses(vocabulary_name, texts):
        path = resolve_vocabulary_path(vocabulary_name)
        result = count_tokens(documents(spark, texts), Encoder(path), str(tmp_path))
        expected = [
            (len(text.encode()), len(ids))
            for text, ids in zip(texts, reference_token_ids(path, texts))
        ]
        assert [row[1:] for row in collect_sorted_rows(result.counts)] == expected
        return result.encoded_texts

    initial_texts = [prose(1)] * 50 + ["two  words", "two\nwords"]
    assert verify_and_count_misses(BYTES, initial_texts) == 3
    assert verify_and_count_misses(BYTES, [prose(2, lang="bb"), *initial_texts]) == 1
    assert verify_and_count_misses(BYTES, initial_texts) == 0
    assert verify_and_count_misses(WORDS, initial_texts) == 2
    assert spark.read.parquet(str(tmp_path)).count() == 6


def test_reuses_cached_counts_and_tolerates_duplicate_entries(spark, tmp_path):
    encoder = Encoder(resolve_vocabulary_path(BYTES))
    docs_df = documents(spark, ["one text"])
    count_tokens(docs_df, encoder, str(tmp_path / "real"))
    cache_df = spark.read.parquet(str(tmp_path / "real")).selectExpr(
        "* EXCEPT (n_tokens)", "77L AS n_tokens"
    )
    cache_df.union(cache_df).write.parquet(
        str(tmp_path / "altered"), partitionBy="tokenizer_digest"
    )
    assert collect_sorted_rows(
        count_tokens(docs_df, encoder, str(tmp_path / "altered")).counts
    ) == [(0, 8, 77)]


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    encoder = Encoder(resolve_vocabulary_path(BYTES))
    texts = [row[1] or "" for row in EDGE_CASE_ROWS]
    assert count_tokens(
        make_edge_case_docs(spark, []), encoder, str(tmp_path)
    ).counts.isEmpty()
    result = count_tokens(make_edge_case_docs(spark), encoder, str(tmp_path))
    assert (
        result.encoded_texts
        == len(set(texts))
        == spark.read.parquet(str(tmp_path)).count()
    )
    assert Counter(map(tuple, result.counts.collect())) == Counter(
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(
            EDGE_CASE_ROWS,
            texts,
            reference_token_ids(resolve_vocabulary_path(BYTES), texts),
        )
    )
