"""Jobs that profile, compare and cluster stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailshelf.operators import (
    alignment,
    families,
    menus,
    neighbours,
    reestimation,
    sampling,
    segments,
    stores,
)
from trailshelf.plans.warehouse import Warehouse, load_table_and_classifier


def store_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's expected items and share per category, in long format."""
    trails_df, classifier = load_table_and_classifier(spark, folder)
    return stores.store_distribution(
        stores.compute_store_mixes(trails_df, classifier), classifier.model
    )


def store_distribution_with_prior(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's category distribution, using the model's prior for featureless trails."""
    return stores.compute_distribution_with_prior(
        *load_table_and_classifier(spark, folder)
    )


def sampled_store_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each store's category distribution from a sample of at most 200 of its rows."""
    return sampling.estimate_distribution_from_sample(
        *load_table_and_classifier(spark, folder)
    )


def store_mix_reestimation(spark: SparkSession, folder: str) -> DataFrame:
    """Re-estimate each store's category mix, using its current mix as the prior for its trails."""
    return reestimation.reestimate_mixes(*load_table_and_classifier(spark, folder))


def store_category_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute row and item counts, mean confidence and mean density per store and predicted category."""
    trails_df, classifier = load_table_and_classifier(spark, folder)
    return stores.with_category_scores(
        stores.compute_category_totals(trails_df, classifier), classifier.model
    ).select(
        *stores.NAMED_STORE_KEYS,
        "category_id",
        "category",
        "row_count",
        "no_items",
        "probability",
        "sparsity",
    )


def store_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each store's dropped row counts by reason, and the share of its items that is classified."""
    return stores.store_coverage(*load_table_and_classifier(spark, folder))


def store_assortment(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each store's categories by item share, aggregated across all of its names."""
    return stores.rank_store_categories(*load_table_and_classifier(spark, folder))


def store_focus(spark: SparkSession, folder: str) -> DataFrame:
    """Tell specialist stores from general ones."""
    trails_df, classifier = load_table_and_classifier(spark, folder)
    return stores.store_focus(
        stores.compute_store_mixes(trails_df, classifier), classifier.model
    )


def store_monthly_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each store's mix changes from one crawled month to the next."""
    return stores.compute_monthly_drift(*load_table_and_classifier(spark, folder))


def store_category_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three trails by item count for each high-confidence store category."""
    return menus.get_top_category_trails(*load_table_and_classifier(spark, folder))


def store_menu_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up item counts and predicted categories through each store's menu hierarchy."""
    return menus.build_menu_tree(*load_table_and_classifier(spark, folder))


def align_store_menus(spark: SparkSession, folder: str) -> DataFrame:
    """Map every store's trails onto the largest menu, so that assortments can be compared per menu entry."""
    return alignment.align_menus(*load_table_and_classifier(spark, folder))


def store_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group stores with near-duplicate menus, such as mirrors and rebranded shops."""
    return families.find_store_families(Warehouse(spark, folder).table("breadcrumbs"))


def similar_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Find each store's five nearest neighbours by category mix."""
    return neighbours.similar_stores(
        stores.compute_store_mixes(*load_table_and_classifier(spark, folder))
    )


def store_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the stores into eight segments by category mix."""
    trails_df, classifier = load_table_and_classifier(spark, folder)
    return segments.segment_stores(
        stores.compute_store_mixes(trails_df, classifier), classifier.model.class_count
    )
