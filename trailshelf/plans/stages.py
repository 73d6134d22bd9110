"""Jobs that expose the intermediate output of each stage of the main job, for debugging.

The stages up to and including prediction run on the labelled trails, where ``label_id`` identifies
a trail across stages. The weighting and aggregation stages run on the crawled rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailshelf.operators import features, lexicon, stores, texts, trails
from trailshelf.operators.trails import IS_COMPLETE, TRAIL_COLUMN
from trailshelf.plans.warehouse import Warehouse, load_table_and_classifier
from trailshelf.sources.exports import TRAIL_COLUMNS

_LABELLED = "labelled_trails"
_KEYS = ("label_id",)


def stems_or_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled trail's stems, or an empty string if it is null or has no recognised words."""
    warehouse = Warehouse(spark, folder)
    stems_df = lexicon.lemmatize(
        warehouse.table(_LABELLED), TRAIL_COLUMN, _KEYS, warehouse.lexicon()
    )
    return stems_df.selectExpr(*_KEYS, "array_join(stems, ' ') AS stems")


def vocabulary_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled trail's in-vocabulary stems and pairs, with their occurrence counts."""
    labelled_df, classifier = load_table_and_classifier(spark, folder, _LABELLED)
    return classifier.vectorize(labelled_df, TRAIL_COLUMN, _KEYS).select(
        *_KEYS, "feature", "occurrences"
    )


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled trail's sparse vector of feature counts."""
    labelled_df, classifier = load_table_and_classifier(spark, folder, _LABELLED)
    return classifier.term_frequencies(labelled_df, TRAIL_COLUMN, _KEYS)


def l2_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled trail's L2-normalised feature counts."""
    return features.l2_normalize(term_frequencies(spark, folder), _KEYS).drop(
        "occurrences"
    )


def feature_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of the vocabulary present in each labelled trail."""
    labelled_df, classifier = load_table_and_classifier(spark, folder, _LABELLED)
    return classifier.score_by_key(labelled_df, TRAIL_COLUMN, _KEYS).select(
        *_KEYS, "density"
    )


def ovr_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled trail's one-vs-rest sigmoid probabilities, normalised to sum to 1."""
    labelled_df, classifier = load_table_and_classifier(spark, folder, _LABELLED)
    return texts.predict_proba(labelled_df, TRAIL_COLUMN, _KEYS, classifier).select(
        *_KEYS, "class_idx", "probability"
    )


def top_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the index and probability of each labelled trail's predicted class."""
    labelled_df, classifier = load_table_and_classifier(spark, folder, _LABELLED)
    return classifier.score_by_key(labelled_df, TRAIL_COLUMN, _KEYS).select(
        *_KEYS, "class_idx", "confidence"
    )


def category_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the category id and name for each labelled trail's predicted class."""
    model = Warehouse(spark, folder).classifier().model
    return top_category(spark, folder).select(
        *_KEYS, "class_idx", model.category_id(), model.category()
    )


def drop_empty_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the crawled rows with a non-null, non-empty trail."""
    return trails.drop_empty_text(Warehouse(spark, folder).table("breadcrumbs")).select(
        *TRAIL_COLUMNS
    )


def _get_weighted_rows(spark: SparkSession, folder: str) -> DataFrame:
    trails_df, classifier = load_table_and_classifier(spark, folder)
    scored_df = classifier.score_rows(
        trails.drop_empty_text(trails_df.filter(IS_COMPLETE)).select(*TRAIL_COLUMNS),
        TRAIL_COLUMN,
    )
    return trails.weight_by_items(scored_df).select("*", classifier.model.category_id())


def weight_by_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return each complete row's item-weighted probabilities, one ``w_`` column per class."""
    classes = Warehouse(spark, folder).classifier().model.classes
    weighted_columns = (
        f"weighted_probabilities[{index}] AS `w_{category.category_id}`"
        for index, category in enumerate(classes)
    )
    return _get_weighted_rows(spark, folder).selectExpr(
        *TRAIL_COLUMNS, "weighted_density", *weighted_columns
    )


def score_breadcrumbs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each complete row's predicted category with its weighted confidence and density, unfiltered."""
    weighted_df = _get_weighted_rows(spark, folder)
    return weighted_df.select(
        *TRAIL_COLUMNS, "category_id", "weighted_confidence", "weighted_density"
    )


def drop_no_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scored rows with at least one item and one in-vocabulary feature."""
    return trails.drop_no_signal(score_breadcrumbs(spark, folder))


def store_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's classifiable row count, item count and unnormalised weighted probability sums."""
    mixes_df = stores.compute_store_mixes(*load_table_and_classifier(spark, folder))
    per_class = F.posexplode("expected_items").alias("class_idx", "expected_items")
    return mixes_df.select("store_id", "row_count", "no_items", per_class)


def confident_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the store categories above the confidence threshold, with their row and item counts."""
    trails_df, classifier = load_table_and_classifier(spark, folder)
    confident_df = stores.filter_confident_categories(
        stores.compute_category_totals(trails_df, classifier), classifier.model
    )
    return confident_df.select(
        *stores.NAMED_STORE_KEYS, "category_id", "row_count", "no_items", "probability"
    )
