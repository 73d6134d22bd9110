"""Test that corpus jobs match their SQL equivalents and that training excludes held-out labels."""

from __future__ import annotations

import zlib

import pytest

from tests.comparing import assert_same_table, run_sql
from trailshelf.llm import corpus, jobs
from trailshelf.llm.__main__ import main
from trailshelf.llm.statements import load_sql_statement


@pytest.mark.parametrize("job", [jobs.quality_rules, jobs.benchmark_overlap])
def test_job_matches_reference_sql(spark, larger_warehouse, job):
    expected = run_sql(load_sql_statement(job.__name__), larger_warehouse)
    assert_same_table(job(spark, larger_warehouse).toArrow(), expected)


def test_training_labels_exclude_only_the_holdout_fold(spark, sample_warehouse):
    labels = spark.read.parquet(f"{sample_warehouse}/labels.parquet").collect()
    training_labels = corpus.load_training_labels(
        spark, sample_warehouse, "toxic", corpus.TOXICITY_HOLDOUT
    ).collect()
    assert sorted(training_labels) == sorted(
        (row.doc_id, row.toxic) for row in labels if zlib.crc32(b"%d" % row.doc_id) % 5
    )


def test_cli_writes_job_output(spark, sample_warehouse, tmp_path):
    main(["license_notices", sample_warehouse, str(tmp_path / "result")])
    result_df = spark.read.parquet(str(tmp_path / "result")).join(
        corpus.documents(spark, sample_warehouse), "doc_id"
    )
    assert (
        result_df.filter(
            "contains(text, 'under the MIT License') = contains(licenses, 'MIT')"
        ).count()
        == 200
    )
