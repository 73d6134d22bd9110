"""Test export parsing, model files and scratch storage. The invalid inputs are synthetic."""

from __future__ import annotations

import gzip
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from tests.awkward import CANDIDATE
from tests.comparing import collect_sorted_rows
from tests.examples import (
    BOOKS,
    KITCHEN,
    MODEL,
    export_line,
    create_df,
    write_files,
    write_warehouse,
)
from trailshelf import InvalidModelError, read_breadcrumbs, read_model, write_model
from trailshelf.plans.warehouse import Warehouse
from trailshelf.sources import model_files
from trailshelf.sources.exports import parse_lines
from trailshelf.sources.filesystem import exists
from trailshelf.sources.results import write_json_gzip
from trailshelf.sources.scratch import (
    materialize,
    release,
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)

VALID_LINE = export_line((1, "shop", "Books", 3))

EXPECTED_REJECTION_REASONS = {
    VALID_LINE: None,
    f" \t{VALID_LINE}\t ": None,
    '{"extra": {"noItems": [1e999]}, "noItems": -0, "breadCrumbs": "", "storeName": "", "store\\u0049d": 1}': None,
    export_line((-(2**63), "shop", "Books", 2**63 - 1)): None,
    export_line((1, "true", '["4K"]', 3)): None,
    export_line((1, "-7", "{}", 3)): None,
    "": "blank",
    " \t": "blank",
    " ": "malformed",
    "7": "malformed",
    "null": "malformed",
    '""': "malformed",
    f"[{VALID_LINE}]": "malformed",
    VALID_LINE[:-1]: "malformed",
    VALID_LINE + "}": "malformed",
    VALID_LINE + "]": "malformed",
    VALID_LINE + ",": "malformed",
    VALID_LINE + VALID_LINE: "malformed",
    f"{VALID_LINE},{VALID_LINE}": "malformed",
    VALID_LINE + ',{"__seal":1}]': "malformed",
    VALID_LINE + " // note": "malformed",
    VALID_LINE.replace("}", ",}"): "malformed",
    VALID_LINE.replace('"', "'"): "malformed",
    VALID_LINE.replace("3", "03"): "malformed",
    VALID_LINE.replace("3", "NaN"): "malformed",
    VALID_LINE.replace("Books", "Bo\toks"): "malformed",
    VALID_LINE.replace("Books", "Bo\\oks"): "malformed",
    "{}": "missing_field",
    VALID_LINE.replace("storeId", "storeid"): "missing_field",
    export_line(("1", "shop", None, 3)): "missing_field",
    f'{{"row": {VALID_LINE}}}': "missing_field",
    export_line((2**63, "shop", "Books", 3)): "wrong_type",
    **{
        export_line((1, name, "Books", 3)): "wrong_type"
        for name in (7, -0.5, True, False, {})
    },
    VALID_LINE.replace('"shop"', "1e999"): "wrong_type",
    export_line((1, "shop", ["Books"], 3)): "wrong_type",
    **{
        VALID_LINE.replace("3", count): "wrong_type"
        for count in ("2.5", "3.0", "3e0", '"3"', "true")
    },
}

BLOCK = {"size": 1, "class_coefficients": {"0": 1.0}}


def make_model_json(**overrides) -> str:
    return json.dumps(
        {name: value for name, value in (MODEL | overrides).items() if value is not ...}
    )


def make_model_json_with_block(block) -> str:
    return make_model_json(coefficients={"a": BLOCK, "b": block, "c": BLOCK})


EXPECTED_VALIDATION_RESULTS = {
    make_model_json(): "valid",
    make_model_json(note=[1], intercept=[0, 1, 2e3]) + "\n": "valid",
    make_model_json_with_block({"size": 99, "class_coefficients": {}}): "valid",
    "": "malformed",
    make_model_json()[:-1]: "malformed",
    make_model_json() + "{}": "malformed",
    f"[{make_model_json()}]": "malformed",
    make_model_json(intercept=[float("nan")] * 3): "malformed",
    make_model_json(vocabulary=...): "bad_shape",
    make_model_json(classes=[1, 2, 3]): "bad_shape",
    make_model_json(classes={"0": "10164"}): "bad_shape",
    make_model_json(class_names={"10164": 7}): "bad_shape",
    make_model_json(class_names={"10164": None}): "bad_shape",
    make_model_json(intercept=[0, None, 0]): "bad_shape",
    make_model_json(intercept=[0, "NaN", 0]): "bad_shape",
    make_model_json(intercept=[0, 12345, 0]).replace("12345", "1e999"): "bad_shape",
    make_model_json_with_block({"size": 1, "class_coefficients": {"0": 12345}}).replace(
        "12345", "-1e999"
    ): "bad_shape",
    make_model_json(vocabulary={"home": 0.0}): "bad_shape",
    make_model_json_with_block(None): "bad_shape",
    make_model_json_with_block({"class_coefficients": {}}): "bad_shape",
    make_model_json_with_block(
        {"size": 1, "class_coefficients": {"0": "1"}}
    ): "bad_shape",
    make_model_json(classes={}, intercept=[], coefficients={}): "class_mismatch",
    make_model_json(classes={"0": KITCHEN, "1": BOOKS, "3": 10300}): "class_mismatch",
    make_model_json(classes={"0": KITCHEN, "1": BOOKS, "x": 10300}): "class_mismatch",
    make_model_json(classes={"0": KITCHEN, "1": BOOKS, "2": BOOKS}): "class_mismatch",
    make_model_json(classes={"0": KITCHEN, "1": BOOKS, "2": 1}): "class_mismatch",
    make_model_json(classes={"0": KITCHEN, "01": BOOKS, "2": 10300}): "class_mismatch",
    make_model_json(intercept=[0]): "class_mismatch",
    make_model_json(coefficients={"0": BLOCK}, vocabulary={}): "class_mismatch",
    make_model_json(vocabulary={}): "bad_index",
    make_model_json(vocabulary=MODEL["vocabulary"] | {"home": 1}): "bad_index",
    **{
        make_model_json_with_block(
            {"size": 1, "class_coefficients": {key: 1}}
        ): "bad_index"
        for key in ("10", "-1", "1.5", "home")
    },
    **{
        make_model_json_with_block(
            {"size": 2, "class_coefficients": {"1": 2, key: 3}}
        ): "bad_index"
        for key in ("01", "+1", " 1")
    },
}


def test_parse_lines_reports_first_matching_rejection_reason(spark):
    parsed_df = parse_lines(
        create_df(
            spark, [(line,) for line in EXPECTED_REJECTION_REASONS], "raw_line string"
        )
    )
    assert (
        dict(collect_sorted_rows(parsed_df, "raw_line", "reason"))
        == EXPECTED_REJECTION_REASONS
    )


def test_read_breadcrumbs_decodes_escapes_and_compressed_files(spark, tmp_path):
    trail = (5, ' "Café" ', "A\n> \U0001f52a\\", -2)
    write_files(tmp_path, {"plain.json": [export_line(trail), "", export_line(trail)]})
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(VALID_LINE.encode()))
    assert collect_sorted_rows(read_breadcrumbs(spark, str(tmp_path), strict=True)) == [
        ("packed.json.gz", 1, "shop", "Books", 3),
        ("plain.json", *trail),
        ("plain.json", *trail),
    ]


def test_strict_read_fails_on_invalid_line(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.json": [VALID_LINE, "{}"]})
    assert read_breadcrumbs(spark, input_dir).count() == 1
    with pytest.raises(SparkRuntimeException, match="missing_field"):
        read_breadcrumbs(spark, input_dir, strict=True).count()


@pytest.mark.parametrize(
    "name", ["a.json", "part-00000.snappy.parquet", "part-00000.csv.gz"]
)
def test_write_json_gzip_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    output_dir = write_files(tmp_path, {name: [VALID_LINE]})
    with pytest.raises(FileExistsError, match=name):
        write_json_gzip(spark.range(1), output_dir)
    assert (tmp_path / name).exists()


def test_validate_models_reports_first_matching_verdict(spark):
    results_df = model_files.validate_models(
        create_df(
            spark, [(text, text) for text in EXPECTED_VALIDATION_RESULTS], "model_files"
        )
    )
    assert (
        dict(collect_sorted_rows(results_df, "model_name", "verdict"))
        == EXPECTED_VALIDATION_RESULTS
    )


def test_load_model_fails_on_missing_model(spark):
    with pytest.raises(InvalidModelError, match="found 0"):
        model_files.load_model(
            create_df(spark, [("other", make_model_json())], "model_files"), "current"
        )


def test_coefficient_blocks_match_classes_by_position_and_round_trip(spark, tmp_path):
    model = model_files.load_model(
        create_df(spark, [("m", json.dumps(CANDIDATE))], "model_files"), "m"
    )
    assert [category.category_id for category in model.classes] == [BOOKS, KITCHEN, -7]
    assert collect_sorted_rows(model.coefficients) == [
        (0, 0, 3.0),
        (0, 3, 0.0),
        (2, 1, 5.5),
        (2, 2, 6.0),
    ]

    write_model(model, str(tmp_path / "model"))
    reloaded_model = read_model(spark, str(tmp_path / "model"))
    assert reloaded_model.classes == model.classes
    assert collect_sorted_rows(reloaded_model.vocabulary) == collect_sorted_rows(
        model.vocabulary
    )
    assert collect_sorted_rows(reloaded_model.coefficients) == collect_sorted_rows(
        model.coefficients
    )
    (file,) = tmp_path.glob("model/part-*")
    assert json.loads(file.read_text())["coefficients"]["1"] == {
        "size": 0,
        "class_coefficients": {},
    }


def test_warehouse_caches_classifier_until_files_change(spark, tmp_path):
    warehouse_dir = write_warehouse(tmp_path)
    cached_classifier = Warehouse(spark, warehouse_dir).classifier()
    assert Warehouse(spark, warehouse_dir).classifier() is cached_classifier
    write_warehouse(tmp_path, model_files=[("current", json.dumps(CANDIDATE))])
    assert Warehouse(spark, warehouse_dir).classifier().model.feature_count == 4


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_dir = create_scratch_folder(spark, "outside")
    with scratch_scope(spark):
        file = materialize(spark.range(3), "numbers").inputFiles()[0]
        assert exists(spark, file)
    assert (
        Path(get_scratch_root(spark).removeprefix("file:"))
        in Path(file.removeprefix("file:")).parents
    )
    assert exists(spark, unscoped_dir) and not exists(spark, file)


def test_release_deletes_scratch_table_and_ignores_other_dataframes(spark):
    scratch_df = materialize(spark.range(3), "numbers")
    file = scratch_df.inputFiles()[0]
    release(scratch_df.filter("id > 0"), spark.read.parquet(file))
    assert exists(spark, file)
    release(scratch_df)
    assert not exists(spark, file)


def test_scratch_root_requires_shared_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
