"""Main batch job: infer each store's product categories from JSON Lines exports."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from trailshelf.concurrency import run_in_parallel
from trailshelf.operators.classifier import Classifier
from trailshelf.operators.stores import (
    NAMED_STORE_KEYS,
    sort_by_store,
    get_store_categories,
    store_probabilities,
    store_totals,
)
from trailshelf.operators.trails import (
    CONFIDENCE_THRESHOLD,
    score_usable_rows,
    build_trail_predictions,
)
from trailshelf.sources.exports import (
    get_invalid_lines,
    parse_and_materialize,
    read_lines,
    require_valid_lines,
    get_valid_trails,
)
from trailshelf.sources.results import publish, require_disjoint_paths, write_json_gzip
from trailshelf.sources.scratch import materialize, release


class Analysis(NamedTuple):
    """DataFrames that read the three output directories written by ``analyze``."""

    probabilities: DataFrame
    categories: DataFrame
    predictions: DataFrame


def analyze(
    input_path: str,
    probabilities_path: str,
    categories_path: str,
    predictions_path: str,
    classifier: Classifier,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
    keep_unknown: bool = False,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> Analysis:
    """Score the exported trails once and write three directories of gzipped JSON Lines.

    Writes each store's probability for every category to ``probabilities_path``, its categories
    with a mean confidence above ``threshold`` to ``categories_path`` (sorted by store), and the top
    category of every usable row to ``predictions_path``. Output from a previous or interrupted run
    is overwritten, but only after all input has been parsed and scored.

    Invalid lines are skipped and written to ``quarantine_path`` if given; with ``strict`` they fail the job.
    With ``keep_unknown``, trails with no in-vocabulary features are scored with the model's prior.
    """
    output_paths = (
        probabilities_path,
        categories_path,
        predictions_path,
        quarantine_path,
    )
    require_disjoint_paths(input_path, *filter(None, output_paths))
    model = classifier.model
    parsed_df = parse_and_materialize(read_lines(model.spark, input_path))
    if strict:
        require_valid_lines(parsed_df)
    scored_df = score_usable_rows(
        get_valid_trails(parsed_df).drop("file_name"),
        classifier,
        "prior" if keep_unknown else "drop",
    )
    scored_df = materialize(scored_df.drop("margins"), "kept-rows")

    if quarantine_path:
        write_json_gzip(get_invalid_lines(parsed_df), quarantine_path)
    predictions_df, totals_df = run_in_parallel(
        model.spark,
        lambda: publish(build_trail_predictions(scored_df, model), predictions_path),
        lambda: materialize(
            store_totals(scored_df, model, [*NAMED_STORE_KEYS, "class_idx"]), "totals"
        ),
    )
    probabilities_df, categories_df = run_in_parallel(
        model.spark,
        lambda: publish(store_probabilities(totals_df, model), probabilities_path),
        lambda: publish(
            sort_by_store(get_store_categories(totals_df, model, threshold)),
            categories_path,
        ),
    )
    release(parsed_df, scored_df, totals_df)
    return Analysis(probabilities_df, categories_df, predictions_df)
