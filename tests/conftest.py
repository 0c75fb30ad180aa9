from __future__ import annotations

import os
from pathlib import Path

import pytest

from termloom import build_session
from tests import awkward_tables
from tests.support import LARGE_SCALE_CONF, create_df, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose dates that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Allow two attempts per task so tests can inject a task failure.
    session = build_session("termloom-tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


def _get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a dataset large enough for meaningful accuracy checks."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def largest_dir() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.ROWS_BY_TABLE
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Provide sample tables with default config, then edge-case tables with large-scale config."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def corpus_of(spark):
    return lambda *rows: create_df(spark, "doc string, text string", rows)


@pytest.fixture
def counts_of(spark):
    return lambda *rows: create_df(spark, "doc string, term string, n bigint", rows)


@pytest.fixture
def folder_of(tmp_path):
    def write_files(files: dict[str, bytes | str], name: str = "input") -> str:
        directory = tmp_path / name
        directory.mkdir()
        for file_name, content in files.items():
            data = content.encode() if isinstance(content, str) else content
            (directory / file_name).write_bytes(data)
        return str(directory)

    return write_files


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
