"""Test reports against hand-computed values, using a synthetic warehouse that keeps the arithmetic simple.

Each word's probabilities are round numbers. ``tool`` ties two classes at exactly the 0.5 threshold,
class C is never the top prediction, and the classes are not ordered by id.
"""

from __future__ import annotations

import json
import math

import pytest

from tests.comparing import approx_rows, collect_sorted_rows
from tests.examples import create_df, make_timestamp, write_warehouse
from trailshelf.operators.diagnostics import find_ambiguous_trails
from trailshelf.operators.menus import misfiled_trails
from trailshelf.plans.warehouse import Warehouse

A, B, C = 30, 10, 20


def logit(probability: float) -> float:
    return math.log(probability / (1 - probability)) if probability else -800.0


def model(class_names: dict[int, str], margins: dict[str, list[float]]) -> str:
    blocks = (
        {index: weight for index, weight in enumerate(column) if weight}
        for column in zip(*margins.values())
    )
    return json.dumps(
        {
            "classes": dict(enumerate(class_names)),
            "class_names": class_names,
            "intercept": [0] * len(class_names),
            "vocabulary": {word: index for index, word in enumerate(margins)},
            "coefficients": {
                index: {"size": 0, "class_coefficients": block}
                for index, block in enumerate(blocks)
            },
        }
    )


def probabilities_to_margins(
    **probabilities: tuple[float, ...],
) -> dict[str, list[float]]:
    return {
        word: list(map(logit, class_probs))
        for word, class_probs in probabilities.items()
    }


CURRENT_MARGINS = probabilities_to_margins(
    home=(0.85, 0.1, 0.05),
    kitchen=(0.65, 0.25, 0.1),
    book=(0.15, 0.75, 0.1),
    tool=(0.5, 0.5, 0),
    knife=(0.45, 0.55, 0),
) | {"art": [0.5, 0, 0]}
CANDIDATE_MARGINS = probabilities_to_margins(
    home=(0.1, 0.9), tool=(0.2, 0.8), knife=(0.5, 0.5), show=(0.7, 0.3)
)

# JANUARY falls in January in UTC but in February in the session time zone.
JANUARY = make_timestamp(days=30, hours=23)
MARCH = make_timestamp(days=70)
TRAILS = [
    *[(1, "a", "Home", 6, JANUARY, JANUARY)] * 2,
    (1, "a", "Show > Kitchen", 4, JANUARY, JANUARY),
    (1, "b", "Show >> Books ", 16, MARCH, MARCH),
    (2, "z", "Tools", 10, None, JANUARY),
    (2, "y", "Knives", 16, JANUARY, JANUARY),
    (6, "f", "Home", 4, JANUARY, JANUARY),
    *(
        (*row, MARCH, MARCH)
        for row in [(1, "a", "Acme", 8), (1, None, "", 5), (1, "a", "", 0)]
    ),
    *(
        (*row, MARCH, MARCH)
        for row in [(3, "c", "Acme", 1), (3, "c", "Bolt", 1), (4, "d", " ", 2)]
    ),
    *(
        (*row, MARCH, MARCH)
        for row in [
            (1, "a", "Acme acme", 0),
            (5, "e", "Home", None),
            (None, "x", "Zenith", 1),
        ]
    ),
]
PRODUCTS = [(6, "Books")] * 2 + [
    (2, "Home"),
    (6, "Home"),
    (2, "Tools"),
    (None, "Books"),
    (3, "Books"),
    (2, None),
]
LABELS = [("Home", "A")] * 9 + [("Tools", "B")] * 3 + [("Books", "B")] * 2
LABELS += [("Home", "B"), ("Books", "b"), ("Acme", "A"), (None, "A"), ("Home", None)]

# Exclude thresholds that equal a probability only up to floating-point rounding.
COMPARISON_FILTERS = {"threshold_sweep": "threshold_percent IN (45, 50, 60, 90)"}


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("by-hand"),
        breadcrumbs=TRAILS,
        product_texts=[
            (product_id, *product) for product_id, product in enumerate(PRODUCTS)
        ],
        labelled_trails=[
            (label_id, None, *label) for label_id, label in enumerate(LABELS)
        ],
        model_files=[
            ("current", model({A: "A", B: "B", C: "C"}, CURRENT_MARGINS)),
            ("candidate", model({B: "B", A: "A"}, CANDIDATE_MARGINS)),
        ],
    )


def test_trail_is_misfiled_only_if_parent_and_leaf_predictions_are_confident_and_differ(
    spark, warehouse
):
    texts = [
        "Acme > Home > Books",
        "Home > Kitchen",
        "Books > Tools",
        "Acme > Books",
        "Home / Books",
        "Home >",
    ]
    trails_df = create_df(
        spark,
        [(store, "a", text, 2) for store in (1, 1, 2) for text in texts],
        "breadcrumbs",
    )
    misfiled_df = misfiled_trails(trails_df, Warehouse(spark, warehouse).classifier())
    assert collect_sorted_rows(misfiled_df) == approx_rows(
        [("Acme > Home > Books", A, 0.85, B, 0.75, 6, 2)]
    )


def test_trails_at_threshold_are_ambiguous_and_ranked_by_items_then_text(
    spark, warehouse
):
    rows = [(1, "a", "tools", 2), (2, "b", "tools", 2), (1, "a", "Tools", 4)]
    rows += [(1, "a", "tool", 5), (1, "a", "Knives", 9)]
    ambiguous_df = find_ambiguous_trails(
        create_df(spark, rows, "breadcrumbs"), Warehouse(spark, warehouse).classifier()
    )
    assert collect_sorted_rows(ambiguous_df) == [
        ("Tools", 2, A, 0.5, B, 0.5, 4, 1),
        ("tool", 1, A, 0.5, B, 0.5, 5, 1),
        ("tools", 3, A, 0.5, B, 0.5, 4, 2),
    ]
