import os
from pathlib import Path

import pytest

from tests.support import awkward
from tests.support.tables import write_dataset
from tidemill.session import build_session
from tidemill.sources.datasets import SCHEMAS


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.001,awkward",
        help="what to run the jobs on: folders in TEST_DATA_DIR, 'awkward' (generated odd rows) or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--datasets").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the optimizing JIT compiler (C2).
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.stage.maxConsecutiveAttempts": "20",
        # Use a large UTC offset to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session(4, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_rows(spark):
    return awkward.generate_datasets(spark)


@pytest.fixture(scope="session")
def awkward_dir(awkward_rows, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward_rows.items():
        for part in range(3):
            write_dataset(folder, name, rows[part::3])
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_dataset(folder, name, [])
    return str(folder)


@pytest.fixture(scope="session")
def data_dir(request):
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(f"{request.param}_dir")
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)
