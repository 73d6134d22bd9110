"""Jobs that run model diagnostics on crawled trails and assess the impact of replacing the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailshelf.operators import diagnostics, menus, model_changes, propagation
from trailshelf.operators.classifier import Classifier
from trailshelf.plans.warehouse import Warehouse, load_table_and_classifier
from trailshelf.sources.scratch import create_scratch_path

CANDIDATE_MODEL = "candidate"


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """List the word and pair features that contribute most to each trail's predicted category."""
    return diagnostics.explain_predictions(*load_table_and_classifier(spark, folder))


def ambiguous_trails(spark: SparkSession, folder: str) -> DataFrame:
    """List trails with ambiguous predictions, by descending item count."""
    return diagnostics.find_ambiguous_trails(*load_table_and_classifier(spark, folder))


def misfiled_trails(spark: SparkSession, folder: str) -> DataFrame:
    """Find trails whose leaf level is classified differently from its parent path."""
    return menus.misfiled_trails(*load_table_and_classifier(spark, folder))


def propagate_unknown_trails(spark: SparkSession, folder: str) -> DataFrame:
    """Infer categories for featureless trails, such as brand names, from the stores they appear in."""
    return propagation.propagate_to_unknown_trails(
        *load_table_and_classifier(spark, folder)
    )


def unknown_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find words missing from the dictionary or the model's vocabulary, with their frequencies."""
    return diagnostics.find_unknown_words(*load_table_and_classifier(spark, folder))


def feature_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each feature occurs in crawled trails, including unused features."""
    return diagnostics.feature_usage(*load_table_and_classifier(spark, folder))


def frequent_missing_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent out-of-vocabulary stem pairs."""
    return diagnostics.find_frequent_missing_pairs(
        *load_table_and_classifier(spark, folder)
    )


def model_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and items that would move between categories under the candidate model."""
    trails_df, current_classifier = load_table_and_classifier(spark, folder)
    return model_changes.model_transitions(
        trails_df,
        current_classifier,
        Warehouse(spark, folder).classifier(CANDIDATE_MODEL),
    )


def model_swap_store_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report which high-confidence store categories the candidate model would keep, add or remove."""
    trails_df, current_classifier = load_table_and_classifier(spark, folder)
    return model_changes.compare_store_categories(
        trails_df,
        current_classifier,
        Warehouse(spark, folder).classifier(CANDIDATE_MODEL),
    )


def prune_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the model with low-magnitude weights pruned, and measure how many predictions change."""
    trails_df, classifier = load_table_and_classifier(spark, folder)
    pruned_model = model_changes.prune_model(
        classifier.model, output or create_scratch_path(spark, "pruned-model")
    )
    return model_changes.build_pruning_report(
        trails_df, classifier, Classifier(pruned_model, classifier.lexicon)
    )
