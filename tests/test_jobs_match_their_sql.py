"""Test that every job with an exact result matches its reference SQL on typical and edge-case data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_table, run_sql
from trailshelf.plans.catalog import JOBS
from trailshelf.plans.statements import load_sql_statement
from trailshelf.plans.warehouse import Warehouse

EXACT_JOBS = [name for name in JOBS if load_sql_statement(name)]


@pytest.fixture(scope="module", params=["awkward_warehouse", "sample_warehouse"])
def outcomes(request, spark):
    """Yield an (actual, expected) future per selected job. Small jobs mostly wait, so run them concurrently."""
    warehouse_dir = request.getfixturevalue(request.param)
    Warehouse(spark, warehouse_dir).classifier()
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_job_and_sql(name):
        return JOBS[name](spark, warehouse_dir).toArrow(), run_sql(
            load_sql_statement(name), warehouse_dir
        )

    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_job_and_sql, name)
        for name in EXACT_JOBS
        if name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(outcomes, name):
    assert_same_table(*outcomes[name].result())
