"""Model diagnostics on real trails: prediction explanations, low-confidence trails and vocabulary coverage."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailshelf.functions.text import TEXT_KEY, is_token, words
from trailshelf.functions.vectors import top_k_indices
from trailshelf.operators.classifier import Classifier
from trailshelf.operators.features import (
    find_frequent_features,
    l2_normalize,
    aggregate_duplicate_texts,
)
from trailshelf.operators.joins import prepare_lookup_table
from trailshelf.operators.ranking import top_per_group, with_position
from trailshelf.operators.stores import STORE_KEYS
from trailshelf.operators.trails import (
    CONFIDENCE_THRESHOLD,
    TRAIL_COLUMN,
    build_row_aggregates,
    sum_columns,
    filter_usable_rows,
)
from trailshelf.sources.scratch import materialize_with_metric


def explain_predictions(
    df: DataFrame, classifier: Classifier, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` features that add most to the predicted class's margin, per distinct usable trail."""
    trails = aggregate_duplicate_texts(
        filter_usable_rows(df), TRAIL_COLUMN, spread="hash"
    )
    predictions = classifier.score_by_key(
        trails, TRAIL_COLUMN, TEXT_KEY, "drop", spread=None
    ).select(*TEXT_KEY, "class_idx")
    contributions = (
        l2_normalize(
            classifier.term_frequencies(trails, TRAIL_COLUMN, TEXT_KEY, spread=None),
            TEXT_KEY,
        )
        .join(predictions.hint("merge"), list(TEXT_KEY))
        .transform(classifier.with_weight)
        .selectExpr(
            *TEXT_KEY, "class_idx", "feature_idx", "unit_value * weight AS contribution"
        )
        .filter("contribution > 0")
    )
    return (
        top_per_group(
            contributions,
            TEXT_KEY,
            [F.desc("contribution"), "feature_idx"],
            top_n,
            "feature_rank",
        )
        .join(trails.hint("merge"), list(TEXT_KEY))
        .join(classifier.feature_names, "feature_idx")
        .select(
            TRAIL_COLUMN,
            "feature_rank",
            classifier.model.category_id(),
            "feature",
            "contribution",
        )
    )


def find_ambiguous_trails(df: DataFrame, classifier: Classifier) -> DataFrame:
    """Return the low-confidence usable trails with their runner-up class, ranked by item count."""
    model = classifier.model
    aggregates = [
        *sum_columns("no_items"),
        F.expr("count(DISTINCT store_id) AS stores"),
    ]
    low_confidence = (
        classifier.score_distinct(
            filter_usable_rows(df), TRAIL_COLUMN, totals=aggregates, featureless="drop"
        )
        .filter(f"confidence <= {CONFIDENCE_THRESHOLD}d")
        .withColumn("runner_up", F.get(top_k_indices("probabilities", 2), 1))
        .select(
            TRAIL_COLUMN,
            model.category_id(),
            "confidence",
            model.category_id("runner_up").alias("runner_up_id"),
            F.expr("probabilities[runner_up] AS runner_up_probability"),
            "no_items",
            "stores",
        )
    )
    ranked = with_position(
        low_confidence, [F.desc("no_items"), TRAIL_COLUMN], "review_rank", start=1
    )
    return ranked.select(TRAIL_COLUMN, "review_rank", *low_confidence.columns[1:])


def find_unknown_words(df: DataFrame, classifier: Classifier) -> DataFrame:
    """Return the tokens, across all trails, that have no lemma or no lemma that is itself a feature."""
    features = classifier.model.vocabulary.selectExpr("feature AS lemma", "feature_idx")
    forms = classifier.lexicon.forms.hint("merge").join(features, "lemma", "left")
    forms = prepare_lookup_table(
        forms.groupBy(F.expr("form AS token")).agg(
            F.expr("count(feature_idx) AS features")
        ),
        "forms",
    )
    # Prepend each trail's distinct words to its full word list to count rows and occurrences in one pass.
    exploded_words = (
        df.select("store_id", words(TRAIL_COLUMN).alias("words"))
        .selectExpr("store_id", "words", "array_distinct(words) AS once")
        .selectExpr(
            "store_id",
            "size(once) AS distinct_words",
            "posexplode(concat(once, words)) AS (position, token)",
        )
    )
    return (
        exploded_words.join(forms, "token", "left")
        .filter("features IS NULL OR features = 0")
        .filter(is_token("token"))
        .groupBy("token", "features")
        .agg(
            F.expr("count_if(position >= distinct_words) AS occurrences"),
            F.expr("count_if(position < distinct_words) AS row_count"),
            F.expr("count(DISTINCT store_id) AS stores"),
        )
        .withColumn(
            "reason",
            F.expr("if(features IS NULL, 'not_in_dictionary', 'not_in_vocabulary')"),
        )
        .select("token", "reason", "occurrences", "row_count", "stores")
    )


def feature_usage(df: DataFrame, classifier: Classifier) -> DataFrame:
    """Return every model feature with its row, occurrence, item and store counts over the usable rows."""
    store_trails = aggregate_duplicate_texts(
        filter_usable_rows(df),
        TRAIL_COLUMN,
        STORE_KEYS,
        build_row_aggregates(),
        spread="range",
    )
    usage = (
        classifier.term_frequencies(
            store_trails,
            TRAIL_COLUMN,
            store_trails.drop(TRAIL_COLUMN).columns,
            spread=None,
        )
        .groupBy("feature_idx")
        .agg(
            *sum_columns("row_count"),
            F.expr("sum(occurrences * row_count) AS occurrences"),
            *sum_columns("no_items"),
            F.expr("count(DISTINCT store_id) AS stores"),
        )
    )
    return classifier.model.vocabulary.join(usage, "feature_idx", "left").fillna(0)


def find_frequent_missing_pairs(
    df: DataFrame, classifier: Classifier, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return the out-of-vocabulary stem pairs found in at least ``min_support`` of the scorable rows.

    Infrequent stems are pruned before pairs are generated, which keeps exact counting affordable.
    """
    trails = aggregate_duplicate_texts(
        filter_usable_rows(df),
        TRAIL_COLUMN,
        totals=build_row_aggregates(),
        spread="hash",
    )
    feature_counts = classifier.term_frequencies(
        trails, TRAIL_COLUMN, TEXT_KEY, spread=None
    )
    scorable = trails.join(
        feature_counts.hint("merge"), list(TEXT_KEY), "left_semi"
    ).drop("no_items")
    scorable, total_rows = materialize_with_metric(
        scorable, "kept-trails", "sum(row_count)"
    )
    min_rows = math.ceil(min_support * (total_rows or 1))
    return (
        find_frequent_features(
            scorable, TRAIL_COLUMN, classifier.lexicon, min_rows, with_stems=False
        )
        .join(classifier.feature_names, "feature", "left_anti")
        .toDF("pair", "estimated_rows")
    )
