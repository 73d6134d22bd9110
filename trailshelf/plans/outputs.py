"""Jobs that publish the three main results to ``output``, which defaults to a scratch folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailshelf.analysis import analyze
from trailshelf.concurrency import run_in_parallel
from trailshelf.operators import stores, trails
from trailshelf.operators.classifier import Classifier
from trailshelf.plans.warehouse import (
    DEFAULT_MODEL,
    Warehouse,
    load_table_and_classifier,
)
from trailshelf.sources.archive import restore_files, restore_model
from trailshelf.sources.results import publish, read_predictions
from trailshelf.sources.scratch import create_scratch_folder


def analyze_breadcrumbs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the main job on the archived files and return the union of its three outputs."""
    warehouse = Warehouse(spark, folder)
    restored_path = create_scratch_folder(spark, "restored")
    exports_path, dictionary_path, model_path = (
        f"{restored_path}/{name}" for name in ("exports", "dictionary", "model")
    )
    run_in_parallel(
        spark,
        lambda: restore_files(warehouse.table("breadcrumb_lines"), exports_path),
        lambda: restore_files(warehouse.table("dictionary_lines"), dictionary_path),
        lambda: restore_model(
            warehouse.table("model_files"), DEFAULT_MODEL, model_path
        ),
    )
    classifier = Classifier.from_files(
        spark, model_path, dictionary_path, warehouse.table("suffix_rules")
    )
    output = output or create_scratch_folder(spark, "analysis")
    results = analyze(
        exports_path,
        f"{output}/probabilities",
        f"{output}/categories",
        f"{output}/predictions",
        classifier,
    )

    category_ids = [category.category_id for category in classifier.model.classes]
    stack_args = ", ".join(
        f"{category_id}L, `p_{category_id}`" for category_id in category_ids
    )
    unpivoted_df = results.probabilities.selectExpr(
        "store_id",
        "no_items",
        f"stack({len(category_ids)}, {stack_args}) AS (category_id, probability)",
    )
    outputs = results._replace(probabilities=unpivoted_df)._asdict()
    tagged_dfs = (
        df.withColumn("output_name", F.lit(name)) for name, df in outputs.items()
    )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
    return combined_df.select(
        "output_name",
        "store_id",
        "store_name",
        *results.predictions.drop("store_id").columns,
    )


def breadcrumb_predictions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish each classifiable row's predicted category, with item-weighted probability and density."""
    trails_df, classifier = load_table_and_classifier(spark, folder)
    predictions_df = trails.build_trail_predictions(
        trails.score_usable_rows(trails_df, classifier), classifier.model
    )
    return publish(
        predictions_df, output or create_scratch_folder(spark, "predictions")
    )


def store_probabilities(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish each store's probability for every category, one column per class."""
    trails_df, classifier = load_table_and_classifier(spark, folder)
    weighted_df = trails.weight_by_items(
        trails.aggregate_and_score_trails(
            trails_df, classifier, stores.NAMED_STORE_KEYS
        )
    )
    named_totals_df = weighted_df.withColumnRenamed(
        "weighted_probabilities", "expected_items"
    )
    probabilities_df = stores.store_probabilities(named_totals_df, classifier.model)
    return publish(
        probabilities_df, output or create_scratch_folder(spark, "probabilities")
    )


def store_categories(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish each store's high-confidence categories, sorted by store."""
    trails_df, classifier = load_table_and_classifier(spark, folder)
    categories_df = stores.get_store_categories(
        stores.compute_category_totals(trails_df, classifier), classifier.model
    )
    return publish(
        stores.sort_by_store(categories_df),
        output or create_scratch_folder(spark, "categories"),
    )


def unweighted_probability(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Recover the unweighted confidence and density from the published predictions."""
    output = output or create_scratch_folder(spark, "predictions")
    breadcrumb_predictions(spark, folder, output)
    return trails.unweight_predictions(read_predictions(spark, output))
