"""A small warehouse of edge cases: nulls, duplicates, ties, boundary values and malformed lines.

All data, including the corrupted text, is synthetic.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

from tests.examples import (
    BOOKS,
    EXPORTED_TRAILS,
    KITCHEN,
    MODEL,
    export_line,
    make_timestamp,
    write_warehouse,
)

TEXTS = [
    None,
    "",
    "   ",
    " > ",
    "Tools",
    "Acme",
    "Zenith > Acme",
    "Home",
    "HOME > KITCHEN",
    "Home >\n\tKitchen > > Knives \r",
    "Home > Kitchen",
    "Home > Kitchen > Books",
    "Books > Arts > Home Kitchen",
    "Galleys > Home > Kitchen",
    "Books | Books » Booked",
    "Café_Books > Bücher > 书",
    "Knives > \U0001d400books",
    'He said "tools"\\',
    "Show-Case",
    "Knives",
    "books " * 300 + "> kitchen",
]

CANDIDATE = {
    "classes": {"1": KITCHEN, "0": BOOKS, "2": -7},
    "class_names": {
        "10020": "Books",
        "10164": "Home & Kitchen",
        "-7": 'Cook\'s "Cases"',
        "5": "Unused",
    },
    "intercept": [-1, -2.5e0, -3],
    "vocabulary": {"case_show": 2, "book": 0, "knife": 1, "home": 3},
    "coefficients": {
        "9": {"size": 70, "class_coefficients": {"0": 3, "3": 0.0}},
        "3": {"size": 0, "class_coefficients": {}},
        "5": {"size": 2, "class_coefficients": {"1": 5.5, "2": 6e0}},
    },
    "comment": "extra keys are fine",
}

DAMAGED_LINES = [
    "",
    " \t ",
    "null",
    "[]",
    '{"storeId": 1, "storeName": "alpha", "breadCr',
    export_line((1, "alpha", "Books", 1)) + " and more",
    export_line((1, None, "Books", 1)),
    export_line((1, "alpha", ["Books"], 1)),
    export_line((1, "alpha", "Books", 2.5)),
    export_line((2**63, "alpha", "Books", 1)),
]


def generate_trail_rows() -> list[tuple]:
    """Generate random rows with low-cardinality stores, texts and timestamps, plus duplicates and boundary cases."""
    choice = random.Random(5).choice
    rows = []
    for _ in range(500):
        crawled_at = make_timestamp(
            days=choice([0, 30.99, 31, 75]), minutes=choice([0, 10, 30, 60, 91, 1440])
        )
        received_at = max(crawled_at, make_timestamp(days=choice([0, 3, 34, 80])))
        store_id = choice([None, 1, 1, 1, 2, 3, -4, 2**40])
        store_name = choice([None, "alpha", "alpha", "alpha", "Alpha ", "älpha"])
        item_count = choice([None, -1, 0, 1, 1, 2, 7, 40, 2**33])
        rows.append(
            (
                store_id,
                store_name,
                choice(TEXTS),
                item_count,
                choice([crawled_at] * 9 + [None]),
                received_at,
            )
        )
    one_microsecond = {"microseconds": 1}
    return [
        *rows,
        *rows[:40],
        *((*row[:5], make_timestamp(days=85)) for row in rows[40:80]),
        (5, "edge", "Books", 1, make_timestamp(), make_timestamp(hours=72)),
        (
            5,
            "edge",
            "Books",
            2,
            make_timestamp(minutes=30),
            make_timestamp(hours=72, minutes=30, **one_microsecond),
        ),
        (
            5,
            "edge",
            "Books",
            3,
            make_timestamp(minutes=60, **one_microsecond),
            make_timestamp(days=40),
        ),
        (5, "edge", "Home", 4, make_timestamp(hours=24), make_timestamp(days=2)),
        (6, "edge", "Books", 1, make_timestamp(), make_timestamp(days=40)),
        (
            6,
            "edge",
            "Home",
            4,
            make_timestamp(hours=24, **one_microsecond),
            make_timestamp(days=2),
        ),
        (7, "brands only", "Acme", 2, make_timestamp(), make_timestamp()),
        (7, "brands only", "Bolt", 3, make_timestamp(), make_timestamp()),
        (8, "brands only", "Bolt", 1, make_timestamp(), make_timestamp()),
        (8, "brands only", "Crest", 1, make_timestamp(), make_timestamp()),
        (9, "island", "Dune", 1, make_timestamp(), make_timestamp()),
    ]


def write_edge_case_warehouse(directory: Path) -> str:
    choice = random.Random(6).choice
    trails = EXPORTED_TRAILS + [(5, " é ", text, 2**33) for text in TEXTS[1:]]
    lines = [*map(export_line, trails), *DAMAGED_LINES, *DAMAGED_LINES]
    labels = [
        (
            choice(TEXTS),
            choice([None, "Books", "Books", "Tools", "Home & Kitchen", "books"]),
        )
        for _ in range(150)
    ]
    return write_warehouse(
        directory,
        breadcrumbs=generate_trail_rows(),
        breadcrumb_lines=[
            (n, choice(["007", "a b/c=d%20.json", "_x"]), n, line)
            for n, line in enumerate(lines, 1)
        ],
        product_texts=[
            (n, choice([None, 1, 5, 6, 7, 99]), text)
            for n, text in enumerate(TEXTS * 3, -5)
        ],
        labelled_trails=[
            (n, None, *pair)
            for n, pair in enumerate(labels + [("Books", "Books")] * 150, -20)
        ],
        model_files=[
            ("current", json.dumps(MODEL)),
            ("candidate", json.dumps(CANDIDATE, indent=2)),
            ("cut off", json.dumps(MODEL)[:-9]),
            ("no intercept", json.dumps({**MODEL, "intercept": None})),
        ],
    )
