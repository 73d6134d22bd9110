"""A minimal synthetic dictionary, model and export, with helpers for writing test data."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trailshelf.plans.warehouse import TABLE_SCHEMAS
from trailshelf.sources.dictionary import ENGLISH_SUFFIX_RULES

KITCHEN, BOOKS, TOOLS = 10164, 10020, 10300

DICTIONARY = {
    "index.noun": ["  1 A header line.  "]
    + [
        f"{lemma} n 1 0  "
        for lemma in "home kitchen book art arts knife tool show case".split()
    ],
    "index.verb": ["book v 1 0", "show v 1 0"],
    "noun.exc": ["knives knife", "galleys home_kitchen"],
}

MODEL = {
    "classes": {"0": KITCHEN, "1": BOOKS, "2": TOOLS},
    "class_names": {"10164": "Home & Kitchen", "10020": "Books", "10300": "Tools"},
    "intercept": [-2.0, -2.0, -2.5],
    "vocabulary": {
        feature: index
        for index, feature in enumerate(
            "home kitchen home_kitchen book art arts art_arts book_book knife tool".split()
        )
    },
    "coefficients": {
        "0": {
            "size": 4,
            "class_coefficients": {"0": 3.0, "1": 3.0, "2": 2.0, "8": 1.0},
        },
        "1": {
            "size": 5,
            "class_coefficients": {"3": 4.0, "4": 1.5, "5": 0.5, "6": 0.5, "7": 1.0},
        },
        "2": {"size": 3, "class_coefficients": {"0": -1.0, "8": 1.25, "9": 0.25}},
    },
}

EXPORTED_TRAILS = [
    (1, "alpha", "home kitchen", 10),
    (1, "alpha", "Home > Kitchen > Knives", 30),
    (1, "alpha", "Books > Arts", 1),
    (1, "alpha", "", 7),
    (2, "beta", "Books > Books", 4),
    (2, "beta-outlet", "Books", 2),
    (2, "beta", "show-case", 9),
    (3, "gamma", "Tools", 5),
    (3, "gamma", "Tools", 5),
    (4, "delta", "Home", 0),
    (4, "delta", "Kitchen", -3),
    (4, "delta", " > ", 6),
]

SUFFIX_RULES = [
    (word_class, *rule)
    for word_class, rules in ENGLISH_SUFFIX_RULES.items()
    for rule in rules
]

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def make_timestamp(**offset: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(**offset)


def export_line(trail: Sequence) -> str:
    return json.dumps(
        dict(zip(("storeId", "storeName", "breadCrumbs", "noItems"), trail))
    )


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame. ``schema`` is a DDL string or the name of a warehouse table."""
    return spark.createDataFrame(
        make_arrow_table(rows, TABLE_SCHEMAS.get(schema, schema))
    )


def dictionary_rows(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def write_files(directory: Path, files: Mapping[str, Iterable[str]]) -> str:
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def write_warehouse(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write ``tables`` as a warehouse, defaulting to the test dictionary and model. Other tables are empty."""
    defaults = {
        "dictionary_lines": dictionary_rows(DICTIONARY),
        "suffix_rules": SUFFIX_RULES,
        "model_files": [
            ("current", json.dumps(MODEL)),
            ("candidate", json.dumps(MODEL)),
        ],
    }
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table((defaults | tables).get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)
