"""License scanning by conditional compression.

Text that quotes a license compresses better with that license as the dictionary, even if the
quote is shifted or edited. This ranks templates cheaply but cannot distinguish version 2 from
version 3, so candidates are then verified with an exact word-level diff.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from xxhash import xxh64_digest

from trailshelf.llm.license_templates import (
    CUE_PATTERN,
    SIGNIFICANT_DIFF_PATTERN,
    STOP_WORDS,
    NEGATIONS,
    TEMPLATES,
    Template,
)
from trailshelf.llm.wording import find_template_matches
from trailshelf.llm.workers import BroadcastModel, map_text_blocks

# A template is a candidate for a block if it saves at least this fraction of the bytes it saves on its own text.
MIN_SAVING = 0.35
# Maximum fraction of a candidate's words that may differ, so short templates must match exactly.
MAX_DIFFERENCE = 0.1

_WORD_PATTERN = re.compile(r"v?\d+(?:\.\d+)+|[^\W_]+", re.IGNORECASE)
# Zstandard cannot find matches in the last few bytes of a dictionary or input.
_PADDING = bytes(range(1, 17))
_NOTICES_SCHEMA = "array<struct<license: string, start: int, end: int, bytes_saved: int, differences: array<string>>>"


class Notice(NamedTuple):
    """A license match at character span ``start:end``, with words deleted (-) and inserted (+) relative to the template."""

    license: str
    start: int
    end: int
    bytes_saved: int
    differences: list[str]


def _tokenize_with_spans(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Return normalized words and their character spans, excluding stop words."""
    matches = [
        match
        for match in _WORD_PATTERN.finditer(text)
        if match[0].lower() not in STOP_WORDS
    ]
    return [match[0].lower().replace("licence", "license") for match in matches], [
        match.span() for match in matches
    ]


def _encode_words(words: Sequence[str]) -> bytes:
    """Hash each word to 8 bytes so that letter frequencies do not outweigh a short notice in the compressed size."""
    return b"".join(xxh64_digest(word.encode()) for word in words)


class _Compressor:
    """Measures the compressed size of encoded blocks, using ``dictionary_words`` as a raw dictionary."""

    def __init__(self, dictionary_words: Sequence[str]):
        self._zstd = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(
                _encode_words(dictionary_words) + _PADDING,
                dict_type=zstandard.DICT_TYPE_RAWCONTENT,
            ),
            compression_params=zstandard.ZstdCompressionParameters(
                strategy=zstandard.STRATEGY_LAZY,
                window_log=15,
                hash_log=12,
                chain_log=12,
                search_log=4,
                min_match=6,
            ),
        )

    def size(self, block: bytes) -> int:
        return len(self._zstd.compress(block + _PADDING[::-1]))


class _CompiledTemplate:
    """A tokenized template with its compressor and match thresholds."""

    def __init__(self, template: Template, plain: _Compressor):
        self.license = template.license
        self.words, _ = _tokenize_with_spans(template.text)
        self.max_edits = int(MAX_DIFFERENCE * len(self.words))
        self.compressor = _Compressor(self.words)
        encoded = _encode_words(self.words)
        self.min_saving = MIN_SAVING * (
            plain.size(encoded) - self.compressor.size(encoded)
        )


class LicenseScanner:
    """Searches for ``templates`` near matches of ``cues``, a prefilter regex that every template must match."""

    def __init__(
        self, templates: Sequence[Template] = TEMPLATES, cues: str = CUE_PATTERN
    ):
        self._cues = re.compile(cues, re.IGNORECASE)
        if unreachable := [
            template.license
            for template in templates
            if not self._cues.search(template.text)
        ]:
            raise ValueError(
                f"These templates hold no cue, so they could never be found: {unreachable}"
            )
        self._templates = list(templates)
        # Compressors cannot be serialized to workers, so they are initialized lazily.
        self._plain: _Compressor | None = None
        self._patterns_by_reach: dict[int, list[_CompiledTemplate]] = defaultdict(list)

    def scan(self, texts: pa.Array) -> list[list[Notice]]:
        """Return each text's notices sorted by position, resolving overlaps by highest ``bytes_saved``."""
        if self._plain is None:
            self._prepare()
        results: list[list[Notice]] = [[] for _ in range(len(texts))]
        for index in np.flatnonzero(
            pc.match_substring_regex(texts, self._cues.pattern, ignore_case=True)
        ):
            text = texts[index].as_py()
            covered = np.zeros(len(text), bool)
            for notice in sorted(
                self._confirmed(text), key=lambda notice: (-notice.bytes_saved, notice)
            ):
                if not covered[notice.start : notice.end].any():
                    covered[notice.start : notice.end] = True
                    results[index].append(notice)
            results[index].sort(key=lambda notice: notice.start)
        return results

    def _prepare(self) -> None:
        self._plain = _Compressor([])
        for template in self._templates:
            pattern = _CompiledTemplate(template, self._plain)
            stride = 10 * 4 ** max(
                0, math.ceil(math.log((len(pattern.words) + pattern.max_edits) / 10, 4))
            )
            self._patterns_by_reach[stride].append(pattern)

    def _confirmed(self, text: str) -> Iterator[Notice]:
        """Yield verified notices. Block size scales with template length, since a long block would mask a short match."""
        words, spans = _tokenize_with_spans(text)
        cue_indices = [
            bisect_right(spans, cue.start(), key=lambda span: span[1])
            for cue in self._cues.finditer(text)
        ]
        for stride, patterns in self._patterns_by_reach.items():
            for offset in {
                max(0, index // stride - 1) * stride for index in cue_indices
            }:
                block = words[offset : offset + 3 * stride]
                for bytes_saved, pattern in self._winners(
                    _encode_words(block), patterns
                ):
                    for start, end, differences in find_template_matches(
                        pattern.words, block, pattern.max_edits
                    ):
                        first, last = offset + start, offset + end - 1
                        is_negated = not NEGATIONS.isdisjoint(
                            words[max(0, first - 2) : first]
                        )
                        if not is_negated and not any(
                            re.fullmatch(SIGNIFICANT_DIFF_PATTERN, edit)
                            for edit in differences
                        ):
                            yield Notice(
                                pattern.license,
                                spans[first][0],
                                spans[last][1],
                                bytes_saved,
                                differences,
                            )

    def _winners(
        self, block: bytes, patterns: list[_CompiledTemplate]
    ) -> list[tuple[int, _CompiledTemplate]]:
        baseline_size = self._plain.size(block)
        savings = (
            (baseline_size - pattern.compressor.size(block), pattern)
            for pattern in patterns
        )
        return [
            (bytes_saved, pattern)
            for bytes_saved, pattern in savings
            if bytes_saved >= pattern.min_saving
        ]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, cues: str = CUE_PATTERN
) -> DataFrame:
    """Return ``doc_id, notices`` with every verified ``Notice`` in each row's full text, without a shuffle.

    Runtime is linear in text length, regardless of the number of notices. Null and empty texts have
    no notices. Overlapping notices with equal ``bytes_saved`` resolve to the alphabetically first
    license. Null IDs and duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    broadcast_scanner = BroadcastModel(
        docs.sparkSession, LicenseScanner(templates, cues)
    )
    notice_type = pa.struct(
        zip(Notice._fields, [pa.string(), *[pa.int32()] * 3, pa.list_(pa.string())])
    )
    notices = map_text_blocks(
        lambda texts: pa.array(
            broadcast_scanner.get().scan(texts), pa.list_(notice_type)
        ),
        "text",
        _NOTICES_SCHEMA,
    )
    return docs.select("doc_id", notices.alias("notices"))
