"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trailshelf.plans import (
    category_reports,
    inputs,
    loads,
    model_reports,
    modelling,
    outputs,
    products,
    stages,
    store_reports,
    streams,
)

_REPORT_MODULES = (store_reports, category_reports, model_reports)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (
        outputs,
        inputs,
        products,
        *_REPORT_MODULES,
        modelling,
        loads,
        streams,
        stages,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
