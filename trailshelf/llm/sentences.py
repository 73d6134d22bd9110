"""Sentence and word tokenization that undoes common obfuscations of toxic words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailshelf.llm.arrays import lengths_to_bounds, concat_ranges
from trailshelf.llm.text_blocks import TextBlock, build_byte_class_table
from trailshelf.llm.workers import to_list_array

_IS_LETTER = build_byte_class_table(rb"[a-z\x80-\xff]")
# Separator bit flags: terminal punctuation plus whitespace ends a sentence, and a newline sets both flags.
_STOP, _BLANK = 1, 2
_SEPARATOR_FLAGS = _STOP * build_byte_class_table(
    rb"[.!?\n]"
) | _BLANK * build_byte_class_table(rb"\s")

_MAX_WORD_BYTES = 64


def _split_long_words(words: TextBlock) -> TextBlock:
    """Split words longer than ``_MAX_WORD_BYTES`` at UTF-8 character boundaries, so every chunk is scored."""
    lengths = np.diff(words.bounds)
    long_word_ids = np.flatnonzero(lengths > _MAX_WORD_BYTES)
    counts = (lengths[long_word_ids] - 1) // _MAX_WORD_BYTES
    split_offsets = np.repeat(
        words.bounds[long_word_ids], counts
    ) + _MAX_WORD_BYTES * concat_ranges(np.ones_like(counts), counts)
    while (is_continuation_byte := words.data[split_offsets] >> 6 == 0b10).any():
        split_offsets -= is_continuation_byte
    return words._replace(
        bounds=np.insert(
            words.bounds, words.bounds.searchsorted(split_offsets), split_offsets
        )
    )


class Sentences(NamedTuple):
    """Tokenized texts: the words, each sentence's offsets into the words, and each text's offsets into the sentences."""

    words: pa.Array
    word_bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Lowercase and tokenize the texts, keeping only letters. ``i.d.i.o.t`` and ``i d i o t`` are each one word."""
        block = TextBlock.of(pc.utf8_lower(texts))
        starts, ends, run_bounds = block.runs(_IS_LETTER)
        separators = np.bitwise_or.reduceat(_SEPARATOR_FLAGS[block.data], starts)
        separators[run_bounds[run_bounds > 0] - 1] = _STOP | _BLANK
        ends_word = separators >= _BLANK
        is_single_letter = (
            (ends - starts == 1 + (block.data[starts] >= 0xC0))
            & ends_word
            & np.roll(ends_word, 1)
        )
        ends_word &= ~(
            is_single_letter & np.roll(is_single_letter, -1) & (separators == _BLANK)
        )

        letter_offsets = lengths_to_bounds(ends - starts)
        word_starts, sentence_starts = (
            letter_offsets[np.append(True, x)]
            for x in (ends_word, separators == _STOP | _BLANK)
        )
        words = _split_long_words(
            TextBlock(block.data[_IS_LETTER[block.data].view(bool)], word_starts)
        )
        text_bounds = sentence_starts.searchsorted(letter_offsets[run_bounds])
        return cls(
            words.to_arrow(), words.bounds.searchsorted(sentence_starts), text_bounds
        )

    def to_arrow(self) -> pa.ListArray:
        """Return each text as a list of sentences, where each sentence is a list of words."""
        return to_list_array(
            self.text_bounds,
            to_list_array(self.word_bounds, self.words.cast(pa.string())),
        )
