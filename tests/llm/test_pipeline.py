"""Test the pipeline on a corpus with injected defects, and each stage on edge cases. All texts are synthetic."""

from __future__ import annotations

import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.examples import make_arrow_table
from tests.llm.test_packing import validate_and_count_sequences
from tests.llm.test_token_counts import WORDS, reference_token_ids
from tests.llm.test_toxicity import make_toxic_text
from tests.llm.texts import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    sorted_ids,
    make_edge_case_docs,
    prose,
)
from trailshelf.llm import stages
from trailshelf.llm.tokenizing import resolve_vocabulary_path

BENCHMARK_ITEM = prose(1, 30, "bb")
PII_TEXT = f"{prose(700)} Call 212-555-0142."
CLEAN_ROWS = [(n, prose(n)) for n in range(100, 400) if n % 5]
TOXIC_ROWS = [(n, make_toxic_text(n)) for n in range(100, 400, 5)]
INJECTED_ROWS = [
    (500, prose(101)),
    (501, prose(101).upper()),
    (600, f"{prose(600)} {BENCHMARK_ITEM}"),
    (700, PII_TEXT),
]

FAULTY_ROWS = [
    (None, make_toxic_text(1)),
    (20, make_toxic_text(2)),
    (20, make_toxic_text(2)),
    (None, BENCHMARK_ITEM),
    (4, BENCHMARK_ITEM),
    (21, PII_TEXT),
]
EXPECTED_DROPPED_IDS = {
    stages.drop_toxic: [None, 20, 20],
    stages.drop_near_duplicates: [None, None, 2, 3, 4, 6, 20],
    stages.drop_contaminated: [None, 4],
    stages.replace_personal_data: [],
}


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, 1, int(n % 5 == 0)) for n in range(100, 400)]
    pq.write_table(
        make_arrow_table(CLEAN_ROWS + TOXIC_ROWS + INJECTED_ROWS, DOCUMENTS_SCHEMA),
        warehouse_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id bigint, quality int, toxic int"),
        warehouse_dir / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table([(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA),
        warehouse_dir / "benchmark.parquet",
    )
    return str(warehouse_dir)


@pytest.fixture(scope="module")
def outcomes(spark, warehouse):
    """Yield a future per stage with its results on edge-case and empty input.

    The stages run concurrently because small jobs spend most of their time waiting.
    """

    def run_stage(stage):
        input_dfs = (
            make_edge_case_docs(spark, rows)
            for rows in (EDGE_CASE_ROWS + FAULTY_ROWS, [])
        )
        return [stage(spark, docs, warehouse).collect() for docs in input_dfs]

    with ThreadPoolExecutor(5) as pool:
        yield {
            stage: pool.submit(run_stage, stage) for _, stage in corpus_pipeline.STAGES
        }


def test_pipeline_filters_pseudonymizes_and_packs_documents(spark, warehouse, outcomes):
    pieces = sorted(corpus_pipeline.run(spark, warehouse).collect())
    assert sorted_ids(pieces) == [*sorted_ids(CLEAN_ROWS), 700]
    assert (
        validate_and_count_sequences(pieces, 2048)
        <= sum(piece.length for piece in pieces) // 2048 + 2
    )

    pseudonymized = (
        stages.replace_personal_data(spark, documents(spark, [PII_TEXT]), warehouse)
        .first()
        .text
    )
    (ids,) = reference_token_ids(resolve_vocabulary_path(WORDS), [pseudonymized])
    assert "555-0142" not in pseudonymized and pieces[-1].ids_crc32 == zlib.crc32(
        np.array([*ids, 0], "<u4")
    )


@pytest.mark.parametrize("stage", EXPECTED_DROPPED_IDS)
def test_stage_drops_only_expected_rows_and_preserves_columns(spark, outcomes, stage):
    retained_rows, empty_input_result = outcomes[stage].result()
    assert sorted_ids(
        retained_rows + list(zip(EXPECTED_DROPPED_IDS[stage]))
    ) == sorted_ids(EDGE_CASE_ROWS + FAULTY_ROWS)
    assert list(retained_rows[0].asDict()) == make_edge_case_docs(spark, []).columns
    assert {value for row in retained_rows for value in row[5:]} == {"extra"}
    assert empty_input_result == []


def test_packing_includes_every_edge_case_row(outcomes):
    pieces, empty_input_result = outcomes[stages.pack].result()
    assert sorted_ids(piece for piece in pieces if piece.piece == 0) == sorted_ids(
        EDGE_CASE_ROWS + FAULTY_ROWS
    )
    assert empty_input_result == []
