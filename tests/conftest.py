import os
from pathlib import Path

import pytest

from spendline import StoredTable, build_session
from spendline.catalog import get_reference_sql
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # AQE would coalesce small tables into one partition, so no group would span partitions.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Use a time zone with DST; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=2)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory, awkward) -> str:
    return write_folder(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def stored(spark, target):
    return lambda name: StoredTable(spark, f"{target}/{name}")


@pytest.fixture
def run(spark, awkward_folder, target):
    """Run a job that writes to the target folder and check its result against the reference SQL."""

    def run_and_check(job, folder=awkward_folder):
        assert_matches_sql(job(spark, folder, target), folder, get_reference_sql(job))

    return run_and_check
