"""Tests for tokenization, lemmatization, pair features, vectorization and scoring."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.comparing import approx_rows, collect_sorted_rows
from tests.examples import DICTIONARY, MODEL, dictionary_rows, create_df
from trailshelf import Classifier, Lexicon, lemmatize, tokenize
from trailshelf.operators.features import extract_pair_features
from trailshelf.operators.lexicon import build_lexicon_forms
from trailshelf.sources.dictionary import build_english_suffix_rules, read_dictionary
from trailshelf.sources.model_files import load_model

# Synthetic dictionary whose lemmas cause feature name collisions between different stems and pairs.
AMBIGUOUS_DICTIONARY = {
    "index.noun": ["aa", "ab", "bb", "cc", "box", "axis", "ax"],
    "index.verb": ["axe", "bb"],
    "noun.exc": [
        "abs aa_bb",
        "bcs bb_cc",
        "bcs cc",
        "abcs aa_bb_cc",
        "axes  axis ",
        "boxes",
    ],
}
AMBIGUOUS_WORDS = "aa ab bb cc ABS bcs abcs axes boxes bbed zz a é aa_bb".split()


def create_texts_df(spark, *texts):
    return create_df(spark, enumerate(texts), "id bigint, text string")


def make_classifier(spark, model, lexicon):
    return Classifier(
        load_model(create_df(spark, [("m", json.dumps(model))], "model_files"), "m"),
        lexicon,
    )


def test_tokenize(spark):
    expected = {
        "show-case": ["show", "case"],
        "Men's T-Shirts 4K": ["men", "shirts", "4k"],
        "Café Tables café": ["tables"],
        "foo_bar baz\n": ["baz"],
        "KELVIN İki 12½ ٣3": ["kelvin", "12"],
        "\U0001d400bc to to": ["to", "to"],
        "a > b": [],
        None: [],
    }
    assert collect_sorted_rows(
        tokenize(create_texts_df(spark, *expected), "text", ["id"])
    ) == [
        (row_id, *token)
        for row_id, tokens in enumerate(expected.values())
        for token in enumerate(tokens)
    ]


def test_lemmatize_preserves_word_order_and_all_rows(spark, classifier):
    punctuated_text = (
        "Books > Fine Arts > Essays & Letters > Notes on _____*: Home, Art, Knives"
    )
    df = create_texts_df(
        spark, "home kitchen", "show-case", punctuated_text, "zzz", None
    )
    stems_df = lemmatize(df, "text", ["id"], classifier.lexicon)
    assert [stems for _, stems in collect_sorted_rows(stems_df)] == [
        ["home", "kitchen"],
        ["show", "case"],
        ["book", "art", "arts", "home", "art", "knife"],
        [],
        [],
    ]


def test_exception_entry_overrides_suffix_rules_only_for_its_part_of_speech(spark):
    files = AMBIGUOUS_DICTIONARY | {
        "notes.txt": ["ignored"],
        "index.adj": [" ignored", ""],
    }
    lines_df = create_df(spark, dictionary_rows(files), "dictionary_lines")
    forms = collect_sorted_rows(
        build_lexicon_forms(lines_df, build_english_suffix_rules(spark))
    )
    assert [lemma for form, lemma in forms if form == "axes"] == ["axe", "axis"]
    assert ("boxes", "box") in forms
    assert forms == [
        (form, lemma)
        for form in sorted(dict(forms))
        for lemma in brute_force.base_forms(form, files)
    ]


def test_read_dictionary_raises_when_files_are_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_dictionary(spark, str(tmp_path))


def test_probabilities_and_density(spark, classifier):
    expected = {
        "home kitchen": (0.3, 0.850952, 0.108830, 0.040218),
        "Home > Kitchen > Knives": (0.4, 0.818952, 0.105635, 0.075413),
        "Books > Arts": (0.4, 0.122591, 0.799394, 0.078014),
        "Books > Books": (0.2, 0.110532, 0.819128, 0.070340),
        "show-case": (0.0, 0.379308, 0.379308, 0.241384),
        None: (0.0, 0.379308, 0.379308, 0.241384),
    }
    scores_df = classifier.score_rows(create_texts_df(spark, *expected), "text")
    actual = [
        (density, *probs)
        for _, density, probs in collect_sorted_rows(
            scores_df, "id", "density", "probabilities"
        )
    ]
    assert actual == approx_rows(expected.values())


def test_scores_are_identical_regardless_of_case_and_word_order(spark, classifier):
    variants_df = create_texts_df(
        spark, "Home > Kitchen > Knives, Books & Arts", "ARTS books/knives kitchen HOME"
    )
    first, second = collect_sorted_rows(
        classifier.score_by_key(variants_df, "text", ["id"]), "probabilities"
    )
    assert first == second


def test_vectorize_does_not_truncate_long_text(spark, classifier):
    counts_df = classifier.vectorize(
        create_texts_df(spark, "books " * 100_000 + "knife"), "text", ["id"]
    )
    assert collect_sorted_rows(counts_df, "feature", "occurrences") == [
        ("book", 100_000),
        ("book_book", 4_999_950_000),
        ("knife", 1),
    ]


def test_pair_features_for_text_spanning_multiple_tasks(spark):
    words = [f"w{index}" for index in range(450)]
    dictionary = {"index.noun": words, "noun.exc": ["left w1_w2", "right w2_w3"]}
    lexicon = Lexicon.build(
        create_df(spark, dictionary_rows(dictionary), "dictionary_lines"),
        build_english_suffix_rules(spark),
    )
    text = " ".join([*words, "left", "right", "w7"])
    pairs_df = extract_pair_features(
        create_texts_df(spark, text), "text", ["id"], lexicon
    )
    assert collect_sorted_rows(pairs_df, "pair", "occurrences") == sorted(
        brute_force.count_stem_pairs(text, dictionary).items()
    )


@pytest.fixture(scope="module")
def tangled(spark):
    """Return a model covering about two thirds of the ``AMBIGUOUS_DICTIONARY`` features, and its classifier."""
    all_features = sorted(
        brute_force.features(" ".join(AMBIGUOUS_WORDS * 2), AMBIGUOUS_DICTIONARY)
    )
    vocabulary = sorted(
        {name for position, name in enumerate(all_features) if position % 3}
        | {"aa_bb", "aa_bb_cc"}
    )
    weights = {
        class_id: {index: index * class_id % 7 - 3 for index in range(len(vocabulary))}
        for class_id in (2, 3, 4)
    }
    blocks = {
        class_id: {"size": 0, "class_coefficients": class_weights}
        for class_id, class_weights in weights.items()
    }
    model = {
        **MODEL,
        "vocabulary": {name: index for index, name in enumerate(vocabulary)},
        "coefficients": blocks,
    }
    lexicon = Lexicon.build(
        create_df(spark, dictionary_rows(AMBIGUOUS_DICTIONARY), "dictionary_lines"),
        build_english_suffix_rules(spark),
    )
    return json.loads(json.dumps(model)), make_classifier(spark, model, lexicon)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(AMBIGUOUS_WORDS), max_size=9).map(" > ".join),
        min_size=60,
        max_size=60,
    )
)
def test_pairs_and_scores_match_brute_force(spark, tangled, samples):
    model, classifier = tangled
    df = create_texts_df(spark, *samples)
    assert collect_sorted_rows(
        extract_pair_features(df, "text", ["id"], classifier.lexicon)
    ) == [
        (row_id, *pair)
        for row_id, text in enumerate(samples)
        for pair in sorted(
            brute_force.count_stem_pairs(text, AMBIGUOUS_DICTIONARY).items()
        )
    ]
    scores = classifier.score_by_key(df, "text", ["id"]).collect()
    assert len(scores) == len(samples)
    for score in scores:
        feature_count = len(
            brute_force.unit_vector(
                samples[score.id], AMBIGUOUS_DICTIONARY, model["vocabulary"]
            )
        )
        assert score.density == feature_count / len(model["vocabulary"])
        assert score.probabilities == pytest.approx(
            brute_force.probabilities(samples[score.id], AMBIGUOUS_DICTIONARY, model)
        )


def test_brute_force_matches_hand_computed_values():
    actual = brute_force.probabilities("Books > Arts", DICTIONARY, MODEL)
    assert actual == pytest.approx([0.122591, 0.799394, 0.078014], abs=1e-6)
