import os
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from erario.operators import skew
from erario.queries.catalog import discover_queries
from erario.session import build_session, temporary_settings
from erario.sources import document_folder
from erario.sources.warehouse import Warehouse
from tests.awkward_data import write_edge_case_data


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="awkward,sf0.01",
        help="what to run whole queries on: folders under TEST_DATA_DIR, or 'awkward' for the tests' own data",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        selected_datasets = metafunc.config.getoption("datasets").split(",")
        metafunc.parametrize(
            "dataset", getattr(metafunc.module, "DATASETS", selected_datasets)
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry a failed task once to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results are defined in UTC, so they must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_root():
    return _get_data_root()


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    """Generate the ``awkward`` (edge case) and ``empty`` datasets, and return a dataset name-to-path resolver."""
    generated_dirs = {
        name: tmp_path_factory.mktemp(name) for name in ("awkward", "empty")
    }
    write_edge_case_data(generated_dirs["awkward"])
    for path in generated_dirs["awkward"].iterdir():
        pq.write_table(
            pq.read_schema(path).empty_table(), generated_dirs["empty"] / path.name
        )
    return lambda dataset: str(
        generated_dirs.get(dataset) or _get_data_root() / dataset
    )


@pytest.fixture
def data_dir(folder_of, dataset):
    return folder_of(dataset)


@pytest.fixture(scope="session")
def finished_queries(request, spark, folder_of):
    """Run all queries needed by the selected tests concurrently, since a small query leaves most cores idle."""

    def run_query(name, dataset):
        return discover_queries()[name](
            spark.newSession(), folder_of(dataset)
        ).toArrow()

    test_params = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            case: pool.submit(run_query, *case)
            for case in map(itemgetter("name", "dataset"), test_params)
        }


@pytest.fixture
def result(spark, finished_queries, name, dataset):
    """Return the result of the named catalog query on the dataset."""
    return spark.createDataFrame(finished_queries[name, dataset].result())


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def everything_is_large(spark, monkeypatch):
    """Lower all size thresholds so that small inputs are shuffled, salted and split like large ones."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 3)
    monkeypatch.setattr(skew, "SALTS", 4)
    monkeypatch.setattr(document_folder, "LARGE_DOCUMENT_BYTES", 100)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield
