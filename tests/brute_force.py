"""Naive single-string reference implementation of the text pipeline, used to verify Spark results."""

from __future__ import annotations

import itertools
import math
import re
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence

from trailshelf.sources.dictionary import ENGLISH_SUFFIX_RULES, WORD_CLASSES

Dictionary = Mapping[str, Sequence[str]]


def tokens(text: str | None) -> list[str]:
    def is_word_char(char: str) -> bool:
        return char == "_" or unicodedata.category(char).startswith(("L", "Nd", "Mn"))

    runs = (
        "".join(run) for _, run in itertools.groupby((text or "").lower(), is_word_char)
    )
    return [run for run in runs if re.fullmatch("[a-z0-9]{2,}", run)]


def base_forms(token: str, dictionary: Dictionary) -> list[str]:
    def parse_entries(file_name: str) -> list[list[str]]:
        return [
            line.split()
            for line in dictionary.get(file_name, [])
            if line and not line.startswith(" ")
        ]

    lemmas = set()
    for word_class in WORD_CLASSES:
        irregular = {
            base
            for form, *bases in parse_entries(f"{word_class}.exc")
            if form == token
            for base in bases
        }
        rules = () if irregular else ENGLISH_SUFFIX_RULES.get(word_class, ())
        candidates = {token} | {
            token.removesuffix(suffix) + ending
            for suffix, ending in rules
            if token.endswith(suffix)
        }
        lemmas |= irregular | candidates & {
            fields[0] for fields in parse_entries(f"index.{word_class}")
        }
    return sorted(lemmas)


def stems(text: str | None, dictionary: Dictionary) -> list[str]:
    return [stem for token in tokens(text) for stem in base_forms(token, dictionary)]


def count_stem_pairs(text: str | None, dictionary: Dictionary) -> Counter:
    return Counter(
        "_".join(sorted(pair))
        for pair in itertools.combinations(stems(text, dictionary), 2)
    )


def features(text: str | None, dictionary: Dictionary) -> Counter:
    return Counter(stems(text, dictionary)) + count_stem_pairs(text, dictionary)


def unit_vector(
    text: str | None, dictionary: Dictionary, vocabulary: Mapping[str, int]
) -> dict[int, float]:
    counts = {
        vocabulary[name]: count
        for name, count in features(text, dictionary).items()
        if name in vocabulary
    }
    return {
        index: count / math.hypot(*counts.values()) for index, count in counts.items()
    }


def probabilities(
    text: str | None, dictionary: Dictionary, model: Mapping
) -> list[float]:
    vector = unit_vector(text, dictionary, model["vocabulary"])
    sigmoids = []
    for intercept, class_entry in zip(
        model["intercept"], model["coefficients"].values()
    ):
        dot_product = sum(
            value * class_entry["class_coefficients"].get(str(index), 0)
            for index, value in vector.items()
        )
        sigmoids.append(1 / (1 + math.exp(-intercept - dot_product)))
    return [sigmoid / sum(sigmoids) for sigmoid in sigmoids]
