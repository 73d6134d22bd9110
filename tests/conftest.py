from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_warehouse
from tests.examples import DICTIONARY, MODEL, write_files
from trailshelf import Classifier, create_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose date logic that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = create_session("trailshelf tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "TEST_DATA_DIR must name the folder that holds the sample warehouses"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_warehouse() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_warehouse() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def largest_warehouse() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_warehouse(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_warehouse(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def assets(tmp_path_factory: pytest.TempPathFactory) -> tuple[str, str]:
    """Write the test model and dictionary, and return the model path and dictionary directory."""
    assets_dir = write_files(
        tmp_path_factory.mktemp("assets"),
        {**DICTIONARY, "model.json": [json.dumps(MODEL, indent=2)]},
    )
    return f"{assets_dir}/model.json", assets_dir


@pytest.fixture(scope="session")
def classifier(spark: SparkSession, assets: tuple[str, str]) -> Classifier:
    return Classifier.from_files(spark, *assets)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a setter for Spark session options and restore the original values after the test."""
    original_values = {}

    def set_option(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_option
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
