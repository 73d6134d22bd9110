"""Work out what online stores sell from their breadcrumb trails."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trailshelf.analysis import analyze
from trailshelf.incremental.activity import CrawlSessions, DailyCategoryItems
from trailshelf.incremental.history import CategoryHistory
from trailshelf.incremental.stores import (
    ConfidentCategories,
    FirstSightings,
    LatestCrawlCategories,
    StoreDistributions,
)
from trailshelf.incremental.trails import LiveTrails, Observations, TrailScores
from trailshelf.operators.classifier import Classifier
from trailshelf.operators.trails import CONFIDENCE_THRESHOLD
from trailshelf.plans.catalog import JOBS
from trailshelf.session import create_session
from trailshelf.streaming import feeds
from trailshelf.streaming.jobs import classify_exports, maintain

MAINTAINED_TABLES = {
    "store-distributions": StoreDistributions,
    "confident-categories": ConfidentCategories,
    "latest-crawl-categories": LatestCrawlCategories,
    "category-history": CategoryHistory,
    "first-sightings": FirstSightings,
    "trail-scores": TrailScores,
    "live-trails": LiveTrails,
    "observations": Observations,
    "daily-category-items": DailyCategoryItems,
    "crawl-sessions": CrawlSessions,
}


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    spark = create_session(f"trailshelf {options.command}")
    spark.sparkContext.setLogLevel(options.log_level)
    return spark


def _load_classifier(options: argparse.Namespace) -> Classifier:
    return Classifier.from_files(
        _get_spark_session(options), options.model, options.dictionary
    )


def _analyze(options: argparse.Namespace) -> None:
    analyze(
        options.input,
        options.probabilities,
        options.categories,
        options.predictions,
        _load_classifier(options),
        quarantine_path=options.quarantine,
        strict=options.strict,
        keep_unknown=options.keep_unknown,
        threshold=options.threshold,
    )


def _stream(options: argparse.Namespace) -> None:
    classifier = _load_classifier(options)
    lines_df = feeds.read_export_line_stream(
        classifier.model.spark, options.input, options.files_per_batch
    )
    output_paths = options.predictions, options.quarantine, options.checkpoint
    classify_exports(
        lines_df, classifier, *output_paths, options.interval
    ).awaitTermination()


def _maintain(options: argparse.Namespace) -> None:
    table = MAINTAINED_TABLES[options.table](options.path, _load_classifier(options))
    trails_df = feeds.read_trail_row_stream(
        table.model.spark, options.deliveries, options.files_per_batch
    )
    maintain(table, trails_df, options.interval).awaitTermination()


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    if options.output and "output" not in inspect.signature(job).parameters:
        raise ValueError(
            f"{options.job} writes nothing but its result, so it takes no --output"
        )
    job_kwargs = {"output": options.output} if options.output else {}
    job(_get_spark_session(options), options.warehouse, **job_kwargs).write.parquet(
        options.result
    )


def _list_jobs(_: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trailshelf", description=__doc__)
    parser.add_argument(
        "--log-level", default="WARN", choices=["ERROR", "WARN", "INFO", "DEBUG"]
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    scoring_parser = argparse.ArgumentParser(add_help=False)
    scoring_parser.add_argument("--model", required=True, help="the model's JSON file")
    scoring_parser.add_argument(
        "--dictionary", required=True, help="a dictionary folder in the WordNet layout"
    )
    streaming_parser = argparse.ArgumentParser(add_help=False, parents=[scoring_parser])
    streaming_parser.add_argument(
        "--interval", help="keep running, with a batch this often, such as '5 minutes'"
    )
    streaming_parser.add_argument(
        "--files-per-batch", type=int, help="the most files to take in one batch"
    )

    command = subparsers.add_parser(
        "analyze",
        parents=[scoring_parser],
        help="score exports and write the three main results",
    )
    command.add_argument("input", help="JSON-lines exports: a file, folder or glob")
    command.add_argument(
        "probabilities", help="folder for each store's probability per category"
    )
    command.add_argument(
        "categories", help="folder for the categories each store confidently sells"
    )
    command.add_argument("predictions", help="folder for the best category of each row")
    command.add_argument("--quarantine", help="folder for the invalid lines")
    command.add_argument(
        "--strict",
        action="store_true",
        help="fail on an invalid line before writing anything",
    )
    command.add_argument(
        "--keep-unknown",
        action="store_true",
        help="count unreadable trails with the model's prior",
    )
    command.add_argument(
        "--threshold",
        type=float,
        default=CONFIDENCE_THRESHOLD,
        help="the confidence a category must pass",
    )
    command.set_defaults(handler=_analyze)

    command = subparsers.add_parser(
        "stream", parents=[streaming_parser], help="classify exports as they arrive"
    )
    command.add_argument("input", help="the folder in which JSON-lines exports arrive")
    command.add_argument("predictions", help="folder that predictions are appended to")
    command.add_argument("quarantine", help="folder that invalid lines are appended to")
    command.add_argument("checkpoint", help="folder for the stream's progress")
    command.set_defaults(handler=_stream)

    command = subparsers.add_parser(
        "maintain", parents=[streaming_parser], help="keep a stored table current"
    )
    command.add_argument("table", choices=MAINTAINED_TABLES)
    command.add_argument(
        "deliveries", help="the folder in which Parquet files of trail rows arrive"
    )
    command.add_argument("path", help="where the table is stored")
    command.set_defaults(handler=_maintain)

    command = subparsers.add_parser("run", help="run one job over a warehouse folder")
    command.add_argument(
        "job", choices=JOBS, metavar="job", help="see the jobs command"
    )
    command.add_argument("warehouse", help="the folder of Parquet tables")
    command.add_argument("result", help="a new folder for the result, as Parquet")
    command.add_argument(
        "--output",
        help="where to keep the files, model or stored table that the job writes",
    )
    command.set_defaults(handler=_run_job)

    subparsers.add_parser("jobs", help="list the jobs that run accepts").set_defaults(
        handler=_list_jobs
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    try:
        options.handler(options)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"trailshelf: {error}") from error
