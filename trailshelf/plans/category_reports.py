"""Jobs that report on categories across all stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailshelf.learning import subcategories
from trailshelf.operators import market
from trailshelf.operators.stores import (
    STORE_KEYS,
    compute_category_totals,
    build_store_profiles,
)
from trailshelf.operators.trails import score_usable_rows
from trailshelf.plans.warehouse import Warehouse, load_table_and_classifier


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each category's row, item and seller counts and mean confidence."""
    trails_df, classifier = load_table_and_classifier(spark, folder)
    return market.category_summary(
        compute_category_totals(trails_df, classifier), classifier.model
    )


def category_top_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten largest high-confidence sellers in each category."""
    trails_df, classifier = load_table_and_classifier(spark, folder)
    return market.find_top_sellers(
        compute_category_totals(trails_df, classifier, STORE_KEYS), classifier.model
    )


def category_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Find categories that co-occur in the same stores."""
    return market.category_cooccurrence(
        build_store_profiles(*load_table_and_classifier(spark, folder))
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the store categories, stores and items that pass each of several confidence thresholds."""
    trails_df, classifier = load_table_and_classifier(spark, folder)
    return market.threshold_sweep(
        compute_category_totals(trails_df, classifier), classifier.model
    )


def approx_category_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each category's distinct trail and store counts, per month and overall."""
    trails_df, classifier = load_table_and_classifier(spark, folder)
    return market.estimate_category_reach(
        score_usable_rows(trails_df, classifier), classifier.model
    )


def approx_confidence_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate confidence quantiles for each category."""
    trails_df, classifier = load_table_and_classifier(spark, folder)
    return market.estimate_confidence_quantiles(
        score_usable_rows(trails_df, classifier), classifier.model
    )


def discover_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    """Discover and label subcategories within each category."""
    return subcategories.discover_subcategories(
        *load_table_and_classifier(spark, folder)
    )


def subcategory_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often listings of the same product are assigned to the same discovered subcategory."""
    trails_df, classifier = load_table_and_classifier(spark, folder)
    return subcategories.subcategory_agreement(
        trails_df, Warehouse(spark, folder).table("product_listings"), classifier
    )
