"""Tokenization from a published vocabulary file, producing the same token ids as its native library."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable
from importlib.metadata import version
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trailshelf.llm.arrays import lengths_to_bounds
from trailshelf.llm.text_blocks import TextBlock, build_byte_class_table, iter_blocks
from trailshelf.llm.workers import WordCache, to_list_array, sanitize_text

# The published pre-tokenizer regex of word-level BPE vocabularies. Matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Pipeline steps in a tokenizers config. With the first two, a token never spans a word and the
# space or punctuation that follows it.
_BYTE_LEVEL_REGEX_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_WORD_SPLIT_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_PRETOKENIZER = {"type": "ByteLevel", "add_prefix_space": False}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_LOWERCASE_NORMALIZER = {"type": "Lowercase"}
_PER_WORD_NORMALIZERS = ({"type": "NFC"}, _LOWERCASE_NORMALIZER, _WHITESPACE_NORMALIZER)

_PUNCTUATION = ",.!?"
_IS_STOP, _IS_LETTER = (
    build_byte_class_table(f"[{chars}]".encode()).astype(bool)
    for chars in (_PUNCTUATION, "A-Za-z")
)

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# The tokenizer libraries allocate many objects per token, so encode in small blocks to limit memory use.
_ENCODE_BLOCK_BYTES = 8 * 1024


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Give the folder that holds {filename}, or name it in TOKENIZER_DIR."
        )
    return os.path.join(directory, filename)


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _matches_any_spec(step: dict, *specs: dict) -> bool:
    return any(
        all(step.get(key) == value for key, value in spec.items()) for spec in specs
    )


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether a tokenizers config guarantees the same ids when a text's ``_words`` are encoded separately."""
    pretokenizers = _get_stage_steps(config.get("pre_tokenizer"), "pretokenizers")
    return (
        bool(pretokenizers)
        and _matches_any_spec(
            pretokenizers[0], _BYTE_LEVEL_REGEX_PRETOKENIZER, _WORD_SPLIT_PRETOKENIZER
        )
        and all(
            _matches_any_spec(step, _BYTE_LEVEL_PRETOKENIZER)
            for step in pretokenizers[1:]
        )
        and all(
            _matches_any_spec(step, *_PER_WORD_NORMALIZERS)
            for step in _get_stage_steps(config.get("normalizer"), "normalizers")
        )
        and not any(
            re.search(f"[ {_PUNCTUATION}]", token["content"]) or token["rstrip"]
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _is_safe_split_point(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets whose preceding character is guaranteed not to be whitespace."""
    last, second_last, third_last = (
        data.take(offsets - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    return (
        (last > ord(" "))
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )


def _words(block: TextBlock) -> TextBlock:
    """Split texts before each space that follows a word and each ``_PUNCTUATION`` mark that follows a letter."""
    data = block.data
    spaces = np.flatnonzero(data == ord(" "))
    punctuation = np.flatnonzero(_IS_STOP[data])
    is_split = np.zeros(len(data) + 1, bool)
    is_split[spaces[_is_safe_split_point(data, spaces)]] = is_split[
        punctuation[_IS_LETTER[data[punctuation - 1]]]
    ] = is_split[block.bounds] = True
    return TextBlock(data, np.flatnonzero(is_split))


def _encode_in_blocks(
    encode: Callable[[pa.Array], pa.ListArray], texts: pa.Array
) -> pa.ListArray:
    return pa.chunked_array(
        map(encode, iter_blocks(texts, _ENCODE_BLOCK_BYTES)), _TOKEN_IDS_TYPE
    ).combine_chunks()


class Encoder:
    """Text encoder backed by a tokenizers ``.json`` file or a sentencepiece ``.model`` file.

    No special tokens are added, and nothing is truncated or padded. The file is read on construction
    and serialized with the encoder, so executors need no local copy. If the config supports per-word
    encoding, results are cached so that each distinct word is encoded only once per worker.
    """

    def __init__(self, path: str):
        if not path.endswith((".json", ".model")):
            raise ValueError(f"A vocabulary file must end in .json or .model: {path}")
        with open(path, "rb") as file:
            self._content = file.read()
        self._is_json = path.endswith(".json")
        config = json.loads(self._content) if self._is_json else {}
        self._memo = WordCache() if _supports_per_word_encoding(config) else None
        self._normalizers = (
            _get_stage_steps(config.get("normalizer"), "normalizers")
            if self._memo
            else []
        )
        # Special tokens and accent composition are case-sensitive even with a lowercasing normalizer.
        special_patterns = (
            re.escape(token["content"]) for token in config.get("added_tokens", [])
        )
        self._needs_case = "|".join(
            [r"\pM", *(f"(?i:{pattern})" for pattern in special_patterns)]
        )
        self._library: Any = None

    @property
    def version_digest(self) -> str:
        """A hash of everything that determines the token ids: the file and the library name and version."""
        library = "tokenizers" if self._is_json else "sentencepiece"
        return hashlib.sha256(
            f"{library} {version(library)} ".encode() + self._content
        ).hexdigest()

    def normalized(self, text_col: Column | str) -> Column:
        """Sanitize the text, and collapse whitespace if the tokenizer does too, so token ids are unchanged."""
        text_col = sanitize_text(text_col)
        return (
            F.regexp_replace(text_col, r"[ \t\n\r]+", " ")
            if _WHITESPACE_NORMALIZER in self._normalizers
            else text_col
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text as a list of uint32."""
        if self._library is None:
            self._library = self._load()
        if self._memo is None:
            return _encode_in_blocks(self._encode_each, texts)
        if _LOWERCASE_NORMALIZER in self._normalizers:
            texts = pc.if_else(
                pc.match_substring_regex(texts, self._needs_case),
                texts,
                pc.ascii_lower(texts),
            )
        block = TextBlock.of(texts)
        words = _words(block)
        ids = self._memo.apply(self._encode_words, words.to_arrow())
        return to_list_array(
            ids.offsets.to_numpy()[np.searchsorted(words.bounds, block.bounds)],
            ids.values,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. Mid-text words can be safely concatenated first, which halves tokenizer time."""
        data, bounds = TextBlock.of(words)
        is_inner = (data[bounds[:-1]] == ord(" ")) & _is_safe_split_point(
            data, bounds[1:]
        )
        inner_idx = np.flatnonzero(is_inner)
        outer_idx = np.flatnonzero(~is_inner)
        encoded = _encode_in_blocks(
            self._encode_strung, words.take(inner_idx)
        ), _encode_in_blocks(self._encode_each, words.take(outer_idx))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([inner_idx, outer_idx]), kind="stable")
        )

    def _encode_strung(self, words: pa.Array) -> pa.ListArray:
        encoding = self._library.encode(
            TextBlock.of(words).data.tobytes().decode(), add_special_tokens=False
        )
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        word_starts = lengths_to_bounds(pc.utf8_length(words).to_numpy())
        return to_list_array(
            token_starts.searchsorted(word_starts), np.array(encoding.ids, np.uint32)
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        if not self._is_json:
            return pa.array(
                self._library.encode(texts.to_pylist(), num_threads=1), _TOKEN_IDS_TYPE
            )
        encodings = self._library.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    def _load(self) -> Tokenizer | SentencePieceProcessor:
        if not self._is_json:
            return SentencePieceProcessor(model_proto=self._content)
        # Disable tokenizer threading by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
