"""Standalone jobs for each step of product text classification, from raw text to category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailshelf.operators import features, lexicon, menus, texts
from trailshelf.operators.stores import build_store_profiles
from trailshelf.plans.warehouse import (
    DEFAULT_MODEL,
    Warehouse,
    load_table_and_classifier,
)

_TABLE = "product_texts"
_TEXT = "product_text"
_KEYS = ("text_id",)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Split each product text into lower-case tokens."""
    return lexicon.tokenize(Warehouse(spark, folder).table(_TABLE), _TEXT, _KEYS)


def lemmatize(spark: SparkSession, folder: str) -> DataFrame:
    """Lemmatize the words in each product text."""
    warehouse = Warehouse(spark, folder)
    stems_df = lexicon.lemmatize(
        warehouse.table(_TABLE), _TEXT, _KEYS, warehouse.lexicon()
    )
    return stems_df.selectExpr(
        *_KEYS, "array_join(stems, ' ') AS stems", "bigint(size(stems)) AS stem_count"
    )


def pair_features(spark: SparkSession, folder: str) -> DataFrame:
    """Count every unordered pair of stems in each product text."""
    warehouse = Warehouse(spark, folder)
    return features.extract_pair_features(
        warehouse.table(_TABLE), _TEXT, _KEYS, warehouse.lexicon()
    )


def vectorize(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each product text to a sparse, L2-normalised vector of in-vocabulary features."""
    products_df, classifier = load_table_and_classifier(spark, folder, _TABLE)
    return classifier.vectorize(products_df, _TEXT, _KEYS)


def class_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product text's margin and one-vs-rest probability for every class."""
    products_df, classifier = load_table_and_classifier(spark, folder, _TABLE)
    return texts.class_margins(products_df, _TEXT, _KEYS, classifier)


def predict_proba(
    spark: SparkSession, folder: str, text: str = _TEXT, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Predict each product text's probability distribution over the categories."""
    warehouse = Warehouse(spark, folder)
    return texts.predict_proba(
        warehouse.table(_TABLE), text, _KEYS, warehouse.classifier(model_name)
    )


def categorize(
    spark: SparkSession, folder: str, text: str = _TEXT, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Predict the most likely category for each product text."""
    warehouse = Warehouse(spark, folder)
    return texts.categorize(
        warehouse.table(_TABLE), text, _KEYS, warehouse.classifier(model_name)
    )


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most likely categories for each product text with in-vocabulary features."""
    products_df, classifier = load_table_and_classifier(spark, folder, _TABLE)
    return texts.top_categories(products_df, _TEXT, _KEYS, classifier)


def off_profile_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find products classified with high confidence into a category outside their store's profile."""
    warehouse = Warehouse(spark, folder)
    classifier = warehouse.classifier()
    products_df = warehouse.table(_TABLE).filter("store_id IS NOT NULL")
    predictions_df = texts.categorize(
        products_df, _TEXT, [*_KEYS, "store_id"], classifier
    )
    profiles_df = build_store_profiles(warehouse.table("breadcrumbs"), classifier)
    return menus.off_profile_products(predictions_df, profiles_df).drop(
        "category", "density"
    )
