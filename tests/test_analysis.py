"""File-based end-to-end tests for the main job and the CLI, checked against hand-computed values."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

import pytest

from tests.comparing import approx_rows, collect_sorted_rows
from tests.examples import (
    BOOKS,
    EXPORTED_TRAILS,
    KITCHEN,
    MODEL,
    export_line,
    write_files,
)
from trailshelf import InvalidLineError, analyze
from trailshelf.cli import main

LINES = [export_line(trail) for trail in EXPORTED_TRAILS]
# Synthetic test data: a truncated line.
MALFORMED_LINE = LINES[0][:20]


def read_json_records(directory: str) -> list[dict]:
    part_files = sorted(Path(directory).glob("part-*.json.gz"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in gzip.decompress(part_file.read_bytes()).splitlines()
    ]


@pytest.fixture
def outputs(tmp_path):
    return [
        str(tmp_path / name) for name in ("probabilities", "categories", "predictions")
    ]


@pytest.fixture(scope="module")
def written(spark, assets, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("analysis")
    exports_dir = write_files(
        base_dir / "exports",
        {"a.json": [*LINES[7:], MALFORMED_LINE], "b.json": ["", *LINES[:7]]},
    )
    paths = {
        name: str(base_dir / name)
        for name in ("probabilities", "categories", "predictions", "quarantine")
    }
    *output_dirs, quarantine_dir = paths.values()
    options = [
        "--model",
        assets[0],
        "--dictionary",
        assets[1],
        "--quarantine",
        quarantine_dir,
    ]
    main(["--log-level", "ERROR", "analyze", exports_dir, *output_dirs, *options])
    return {name: read_json_records(path) for name, path in paths.items()}


def test_predictions_are_weighted_and_preserve_duplicates(written):
    fields = [
        "storeId",
        "breadCrumb",
        "categoryId",
        "category",
        "noItems",
        "probability",
        "sparsity",
    ]
    assert list(written["predictions"][0]) == fields
    assert sorted(
        tuple(record.values()) for record in written["predictions"]
    ) == approx_rows(
        [
            (1, "Books > Arts", BOOKS, "Books", 1, 0.799394, 0.4),
            (
                1,
                "Home > Kitchen > Knives",
                KITCHEN,
                "Home & Kitchen",
                30,
                24.568574,
                12.0,
            ),
            (1, "home kitchen", KITCHEN, "Home & Kitchen", 10, 8.509524, 3.0),
            (2, "Books", BOOKS, "Books", 2, 1.637385, 0.2),
            (2, "Books > Books", BOOKS, "Books", 4, 3.276513, 0.8),
            (3, "Tools", KITCHEN, "Home & Kitchen", 5, 1.785783, 0.5),
            (3, "Tools", KITCHEN, "Home & Kitchen", 5, 1.785783, 0.5),
        ]
    )


def test_probabilities_are_grouped_by_store_id_with_columns_in_class_order(written):
    assert list(written["probabilities"][0]) == [
        "storeId",
        "storeName",
        "noItems",
        "p_10164",
        "p_10020",
        "p_10300",
    ]
    assert sorted(
        tuple(record.values()) for record in written["probabilities"]
    ) == approx_rows(
        [
            (1, "alpha", 41, 0.809773, 0.123335, 0.066892),
            (2, "beta", 6, 0.110620, 0.818983, 0.070396),
            (3, "gamma", 10, 0.357157, 0.357157, 0.285687),
        ]
    )


def test_categories_are_grouped_by_store_name_and_sorted_by_store(written):
    fields = [
        "storeId",
        "storeName",
        "categoryId",
        "category",
        "probability",
        "sparsity",
    ]
    assert list(written["categories"][0]) == fields
    assert [tuple(record.values()) for record in written["categories"]] == approx_rows(
        [
            (1, "alpha", BOOKS, "Books", 0.799394, 0.4),
            (1, "alpha", KITCHEN, "Home & Kitchen", 0.826952, 0.375),
            (2, "beta", BOOKS, "Books", 0.819128, 0.2),
            (2, "beta-outlet", BOOKS, "Books", 0.818693, 0.1),
        ]
    )


def test_invalid_lines_are_quarantined(written):
    assert sorted(tuple(record.values()) for record in written["quarantine"]) == [
        ("a.json", "malformed", MALFORMED_LINE),
        ("b.json", "blank", ""),
    ]


def test_rerun_overwrites_partial_output_and_can_keep_unknown_trails(
    classifier, outputs, tmp_path
):
    write_files(Path(outputs[2]), {"part-00099.json": ["left by an interrupted run"]})
    exports_dir = write_files(tmp_path / "exports", {"a.json": LINES})
    result = analyze(
        exports_dir, *outputs, classifier, keep_unknown=True, threshold=0.8
    )
    assert collect_sorted_rows(
        result.predictions.filter("bread_crumb IN ('show-case', ' > ')"),
        "no_items",
        "sparsity",
    ) == approx_rows([(6, 0.6), (9, 0.9)])
    assert result.predictions.count() == 9
    unknown_only_df = result.probabilities.filter("store_id = 4")
    assert collect_sorted_rows(unknown_only_df) == approx_rows(
        [(4, "delta", 6, 0.379308, 0.379308, 0.241384)]
    )
    assert collect_sorted_rows(result.categories, "store_id", "category_id") == [
        (1, KITCHEN),
        (2, BOOKS),
        (2, BOOKS),
    ]


def test_strict_mode_fails_before_any_write(classifier, outputs, tmp_path):
    exports_dir = write_files(
        tmp_path / "exports", {"a.json": [*LINES, MALFORMED_LINE]}
    )
    with pytest.raises(InvalidLineError, match="malformed.*a.json"):
        analyze(exports_dir, *outputs, classifier, strict=True)
    assert not any(Path(output).exists() for output in outputs)


@pytest.mark.parametrize(
    "paths",
    [("in", "a", "a/", "c"), ("in", "a", "a/b", "c"), ("a/*.json", "a", "b", "c")],
)
def test_overlapping_paths_are_rejected(classifier, tmp_path, paths):
    with pytest.raises(ValueError, match="overlaps"):
        analyze(*(f"{tmp_path}/{path}" for path in paths), classifier)


def test_invalid_model_fails_the_job(spark, assets, outputs, tmp_path):
    input_dir = write_files(
        tmp_path,
        {"model.json": [json.dumps({**MODEL, "intercept": [0]})], "a.json": LINES},
    )
    options = ["--model", f"{input_dir}/model.json", "--dictionary", assets[1]]
    with pytest.raises(SystemExit, match="not valid: class_mismatch"):
        main(
            [
                "--log-level",
                "ERROR",
                "analyze",
                f"{input_dir}/a.json",
                *outputs,
                *options,
            ]
        )


def test_run_command_writes_job_result_and_retains_output(
    spark, awkward_warehouse, tmp_path
):
    result_dir = str(tmp_path / "result")
    output_dir = str(tmp_path / "output")
    main(
        [
            "--log-level",
            "ERROR",
            "run",
            "rejected_lines",
            awkward_warehouse,
            result_dir,
            "--output",
            output_dir,
        ]
    )
    assert (
        spark.read.parquet(result_dir).count() == len(read_json_records(output_dir)) > 0
    )


def test_every_job_is_listed_and_documented_with_its_description(capsys):
    main(["jobs"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs["store_focus"] == "Tell specialist stores from general ones."
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, description in listed_jobs.items()
        if f"| `{name}` | {description} |" not in jobs_doc
    ] == []
