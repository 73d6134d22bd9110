"""Stored tables under replays, reordering, crashes and restarts."""

from __future__ import annotations

import json
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException
from pyspark.sql import DataFrame

from tests.awkward import CANDIDATE, DAMAGED_LINES, generate_trail_rows
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.examples import (
    BOOKS,
    EXPORTED_TRAILS,
    KITCHEN,
    make_arrow_table,
    export_line,
    create_df,
    make_timestamp,
    write_files,
    write_warehouse,
)
from trailshelf import Classifier
from trailshelf.cli import main
from trailshelf.concurrency import run_in_parallel
from trailshelf.incremental.activity import CrawlSessions, DailyCategoryItems
from trailshelf.incremental.history import CategoryHistory
from trailshelf.incremental.stores import (
    ConfidentCategories,
    FirstSightings,
    LatestCrawlCategories,
    StoreDistributions,
)
from trailshelf.incremental.trails import LiveTrails, Observations, TrailScores
from trailshelf.plans import loads
from trailshelf.plans.catalog import JOBS
from trailshelf.plans.statements import load_sql_statement
from trailshelf.sources import stored_table
from trailshelf.sources.model_files import load_model
from trailshelf.sources.results import read_json_gzip, read_predictions
from trailshelf.sources.stored_table import StoredTable
from trailshelf.streaming import feeds, jobs

STATEMENTS = {
    StoreDistributions: "stream_store_distribution",
    ConfidentCategories: "stream_store_categories",
    LatestCrawlCategories: "refresh_recrawled_stores",
    CategoryHistory: "store_category_history",
    FirstSightings: "stream_new_store_categories",
    LiveTrails: "upsert_latest_trails",
    Observations: "stream_predictions_without_redeliveries",
    DailyCategoryItems: "stream_daily_category_items",
    CrawlSessions: "stream_crawl_sessions",
}


def inject_failure_before_commit(patch: pytest.MonkeyPatch, batch: str) -> None:
    """Stop a batch at the last moment: all its data is written, and any helper table has committed."""
    create_marker = stored_table.create_marker

    def create_or_crash(spark, location):
        if "/table/" in location and location.endswith(batch):
            raise OSError("power cut")
        create_marker(spark, location)

    patch.setattr(stored_table, "create_marker", create_or_crash)


def rows_scanned(collected: DataFrame) -> int:
    """How many rows Parquet handed to Spark while the table was collected."""
    leaves = collected._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(place)
        for place in range(leaves.size())
        if "parquet" in leaves.apply(place).nodeName()
    ]
    assert scans
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_a_table_upserts_deletes_compacts_and_ignores_replays_and_failures(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "COMPACT_AFTER", 2)
    schema = "key bigint, value string"
    table = StoredTable(spark, str(tmp_path), schema, ["key"])
    assert table.read().isEmpty()
    table.commit(
        "a",
        create_df(spark, [(1, "old"), (2, "old"), (3, "old"), (None, "old")], schema),
    )
    table.commit(
        "b",
        create_df(spark, [(1, "new"), (4, "new")], schema),
        deletes=create_df(spark, [(1, ""), (2, "")], schema),
    )
    table.commit("a", create_df(spark, [(9, "replayed")], schema))
    with pytest.raises(SparkRuntimeException):
        table.commit(
            "c",
            spark.range(9).selectExpr(
                "id AS key", "if(id = 8, raise_error('lost'), 'torn') AS value"
            ),
        )
    assert collect_sorted_rows(table.read()) == [
        (None, "old"),
        (1, "new"),
        (3, "old"),
        (4, "new"),
    ]

    table.commit("c", create_df(spark, [(2, "back"), (None, "new")], schema))
    assert collect_sorted_rows(table.read()) == [
        (None, "new"),
        (1, "new"),
        (2, "back"),
        (3, "old"),
        (4, "new"),
    ]
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 1
    assert collect_sorted_rows(table.read(spark.range(3).toDF("key"))) == [
        (1, "new"),
        (2, "back"),
    ]
    assert collect_sorted_rows(table.written_by("b")) == [(1, "new"), (4, "new")]


@pytest.mark.parametrize("kind", STATEMENTS)
def test_newest_rows_first_with_a_crash_and_a_replay(
    spark, classifier, awkward_warehouse, tmp_path, kind
):
    rows = sorted(generate_trail_rows(), key=lambda row: row[4] or row[5], reverse=True)
    first = create_df(spark, rows[:400:2], "breadcrumbs")
    second = create_df(spark, rows[1:400:2] + rows[400:], "breadcrumbs")
    table = kind(str(tmp_path), classifier)
    table.load("first", first)
    before = table.read().toArrow()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        inject_failure_before_commit(patch, "second")
        table.load("second", second)
    assert_same_table(table.read().toArrow(), before)

    resumed = kind(str(tmp_path), classifier)
    resumed.load("first", first)
    resumed.load("second", second)
    assert_same_table(
        resumed.read().toArrow(),
        run_sql(load_sql_statement(STATEMENTS[kind]), awkward_warehouse),
    )


def test_monthly_loads_resume_where_they_stopped(
    spark, classifier, awkward_warehouse, tmp_path
):
    rows = create_df(spark, generate_trail_rows(), "breadcrumbs")
    table = StoreDistributions(str(tmp_path), classifier)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        inject_failure_before_commit(patch, "2025-02-run000000")
        table.load_months(rows.filter(rows.received_at < make_timestamp(days=36)))
    assert table.table.batches() == {"2025-01-run000000"}
    for changed in (
        rows.filter(rows.received_at != make_timestamp(days=34)),
        rows.union(rows.orderBy("received_at").limit(1)),
    ):
        with pytest.raises(ValueError, match="differ from those recorded"):
            table.load_months(changed)
    table.load_months(rows)
    table.load_months(rows)
    assert_same_table(
        table.read().toArrow(),
        run_sql(load_sql_statement("merge_store_totals"), awkward_warehouse),
    )


def test_monthly_loads_take_in_the_rest_of_an_open_month_and_earlier_months(
    spark, awkward_warehouse, tmp_path
):
    early_february = [
        row
        for row in generate_trail_rows()
        if make_timestamp(days=31) <= row[5] < make_timestamp(days=36)
    ]
    cut = write_warehouse(tmp_path, breadcrumbs=early_february)

    def load_twice(name):
        JOBS[name](spark, cut, str(tmp_path / name))
        loaded = JOBS[name](spark, awkward_warehouse, str(tmp_path / name))
        assert_same_table(
            loaded.toArrow(), run_sql(load_sql_statement(name), awkward_warehouse)
        )

    run_in_parallel(
        spark,
        *(
            partial(load_twice, name)
            for name, job in JOBS.items()
            if job.__module__ == loads.__name__
        ),
    )


def test_after_many_batches_a_lookup_reads_little_and_nothing_was_rewritten_whole(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    table = StoredTable(spark, str(tmp_path), "store_id bigint, id bigint")
    for batch in range(30):
        table.commit(
            f"batch-{batch}",
            spark.range(1000).selectExpr(f"{10 * batch} + id % 10 AS store_id", "id"),
        )
    assert (
        len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 1 + 3 + 5
    )
    assert spark.read.parquet(*table.superseded_folders()).count() == 24_000

    configure("spark.sql.adaptive.enabled", False)
    found = table.read(create_df(spark, [(3,), (155,)], "store_id bigint"))
    assert len(found.collect()) == 200
    assert rows_scanned(found) < 30_000 / 10


def test_late_rows_split_join_and_close_periods(spark, classifier, tmp_path):
    history = CategoryHistory(str(tmp_path), classifier)

    def periods_after(batch, *crawled):
        rows = [(1, "shop", text, 1, make_timestamp(days=day)) for day, text in crawled]
        history.load(batch, create_df(spark, rows, "breadcrumbs"))
        in_days = (
            f"timestampdiff(DAY, TIMESTAMP '{make_timestamp()}', {name})"
            for name in ("valid_from", "valid_to")
        )
        return collect_sorted_rows(
            history.read().selectExpr("category_id", *in_days, "crawls")
        )

    assert periods_after("first", (0, "Books"), (4, "Books"), (8, "Home")) == [
        (BOOKS, 0, 8, 2),
        (KITCHEN, 8, None, 1),
    ]
    assert periods_after("split", (2, None)) == [
        (BOOKS, 0, 2, 1),
        (BOOKS, 4, 8, 1),
        (KITCHEN, 8, None, 1),
    ]
    assert [
        history.as_of(make_timestamp(days=day)).count() for day in (-1, 0, 2, 8, 99)
    ] == [0, 1, 0, 1, 1]
    assert periods_after("joined", (3, "Acme")) == [
        (BOOKS, 0, 8, 2),
        (KITCHEN, 8, None, 1),
    ]


def test_a_category_is_withdrawn_and_returns_with_its_history(
    spark, classifier, tmp_path
):
    table = ConfidentCategories(str(tmp_path), classifier)
    published = []
    for number, (text, items) in enumerate(
        [("home kitchen", 1), ("Tools", 9), ("home kitchen", 10)]
    ):
        table.load(
            f"batch-{number}",
            create_df(spark, [(1, "shop", text, items)], "breadcrumbs"),
        )
        published.append(collect_sorted_rows(table.read(), "category_id", "sparsity"))
    assert published == [[(KITCHEN, 0.3)], [], [(KITCHEN, pytest.approx(0.21))]]


def test_a_late_row_moves_the_latest_crawl_even_after_compaction(
    spark, classifier, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "COMPACT_AFTER", 1)
    table = LatestCrawlCategories(str(tmp_path), classifier)
    published = []
    for hours, text in [(0, "Books"), (24, "Home"), (25, None)]:
        table.load(
            f"hour-{hours}",
            create_df(
                spark,
                [(1, "shop", text, 1, make_timestamp(hours=hours))],
                "breadcrumbs",
            ),
        )
        published.append(
            [
                category_id
                for (category_id,) in collect_sorted_rows(table.read(), "category_id")
            ]
        )
    assert published == [[BOOKS], [BOOKS, KITCHEN], [KITCHEN]]


def test_the_score_cache_adds_only_new_trails_and_never_serves_another_model(
    spark, classifier, tmp_path
):
    def delivery(days, *texts):
        return create_df(
            spark,
            [
                (None, None, text, None, None, make_timestamp(days=days))
                for text in texts
            ],
            "breadcrumbs",
        )

    cache = TrailScores(str(tmp_path), classifier)
    cache.load("january", delivery(0, "Books", "Books", ""))
    cache.load("february", delivery(40, "Books", "Acme"))
    assert collect_sorted_rows(cache.table.written_by("february"), "bread_crumbs") == [
        ("Acme",)
    ]
    assert [
        (text, month.month)
        for text, month in collect_sorted_rows(
            cache.read(), "bread_crumbs", "first_month"
        )
    ] == [
        ("Acme", 2),
        ("Books", 1),
    ]
    candidate = load_model(
        create_df(spark, [("m", json.dumps(CANDIDATE))], "model_files"), "m"
    )
    assert (
        TrailScores(str(tmp_path), Classifier(candidate, classifier.lexicon))
        .read()
        .isEmpty()
    )


def test_a_stream_resumes_after_a_crash_and_takes_in_new_files(
    spark, classifier, assets, awkward_warehouse, tmp_path
):
    deliveries = write_files(tmp_path / "deliveries", {})
    path = str(tmp_path / "stored")

    def deliver(part):
        pq.write_table(
            make_arrow_table(generate_trail_rows()[part::3], feeds.TRAIL_ROWS_SCHEMA),
            f"{deliveries}/{part}.parquet",
        )

    deliver(0)
    deliver(1)
    table = ConfidentCategories(path, classifier)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        inject_failure_before_commit(patch, "stream-1")
        jobs.maintain(
            table, feeds.read_trail_row_stream(spark, deliveries, files_per_batch=1)
        ).awaitTermination()
    deliver(2)
    options = ["--model", assets[0], "--dictionary", assets[1]]
    main(
        [
            "--log-level",
            "ERROR",
            "maintain",
            "confident-categories",
            deliveries,
            path,
            *options,
        ]
    )
    assert len(table.table.batches()) == 3
    assert_same_table(
        table.read().toArrow(),
        run_sql(load_sql_statement("stream_store_categories"), awkward_warehouse),
    )


def test_a_batch_that_crashes_after_writing_is_not_appended_twice(
    spark, classifier, assets, tmp_path
):
    lines = list(map(export_line, EXPORTED_TRAILS))
    exports = write_files(tmp_path / "exports", {"a.json": lines[:8] + DAMAGED_LINES})
    predictions, quarantine, checkpoint = (
        str(tmp_path / name) for name in ("predictions", "quarantine", "checkpoint")
    )
    write = jobs.write_json_gzip

    def write_then_crash(rows, folder):
        write(rows, folder)
        if folder.startswith(predictions):
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(jobs, "write_json_gzip", write_then_crash)
        stream = feeds.read_export_line_stream(spark, exports)
        jobs.classify_exports(
            stream, classifier, predictions, quarantine, checkpoint
        ).awaitTermination()
    write_files(tmp_path / "exports", {"b.json": lines[8:]})
    options = ["--model", assets[0], "--dictionary", assets[1]]
    main(
        [
            "--log-level",
            "ERROR",
            "stream",
            exports,
            predictions,
            quarantine,
            checkpoint,
            *options,
        ]
    )
    assert collect_sorted_rows(read_predictions(spark, predictions), "no_items") == [
        (1,),
        (2,),
        (4,),
        (5,),
        (5,),
        (10,),
        (30,),
    ]
    assert collect_sorted_rows(
        read_json_gzip(spark, quarantine, "raw_line string")
    ) == [(line,) for line in sorted(DAMAGED_LINES)]


def test_a_second_checkpoint_adds_to_the_output_and_quarantine_names_the_real_files(
    spark, classifier, tmp_path
):
    predictions = str(tmp_path / "predictions")
    quarantine = str(tmp_path / "quarantine")
    for number, name in enumerate(["export-1.json", "a b/c=d%20.json"], 1):
        lines = [
            (0, name, 1, export_line((1, "shop", "Books", number))),
            (1, name, 2, "[]"),
        ]
        stream = feeds.replay_export_lines(create_df(spark, lines, "breadcrumb_lines"))
        jobs.classify_exports(
            stream, classifier, predictions, quarantine, f"{tmp_path}/{number}"
        ).awaitTermination()
    assert collect_sorted_rows(read_predictions(spark, predictions), "no_items") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        read_json_gzip(spark, quarantine, "file_name string")
    ) == [("a b/c=d%20.json",), ("export-1.json",)]


def test_live_trails_merge_without_a_lookup_and_a_late_older_row_loses(
    spark, classifier, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "COMPACT_AFTER", 2)
    trails = LiveTrails(str(tmp_path), classifier)
    batches = [
        ([("home", 1, 5), ("books", 2, 5)], [("books", 2), ("home", 1)]),
        ([("home", 0, 7), ("books", 3, 4)], [("books", 2)]),
        ([("books", 4, 6), ("tools", 5, 1)], [("books", 4), ("tools", 5)]),
        ([("home", 6, 6), ("books", 7, 5)], [("books", 4), ("tools", 5)]),
    ]
    for number, (observations, expected) in enumerate(batches):
        summary = create_df(
            spark, observations, "bread_crumbs string, no_items bigint, second bigint"
        ).selectExpr(
            "*",
            "1L AS store_id",
            "'shop' AS store_name",
            "timestamp_seconds(second) AS crawled_at",
            f"timestamp_seconds({number}) AS received_at",
            f"{BOOKS}L AS category_id",
            "1d AS confidence",
        )
        with monkeypatch.context() as patch:
            patch.setattr(
                StoredTable,
                "read",
                lambda *_: pytest.fail("The batch read the stored rows"),
            )
            trails.merge(f"batch{number}", summary.select(trails.table.columns))
        assert (
            collect_sorted_rows(trails.read(), "bread_crumbs", "no_items") == expected
        )
