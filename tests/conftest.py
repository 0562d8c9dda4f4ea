from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from orderloom.operators import skew
from orderloom.session import build_session, temporary_settings
from orderloom.storage.store import Store
from tests.marketplace import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")

# The datasets that every query is tested against.
DATASET_KINDS = ("sample", "awkward", "empty")


@contextmanager
def large_data_paths(spark) -> Iterator[None]:
    """Force the large-data code paths: disable broadcasts and partition coalescing, and probe all rows for skewed keys."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, temporary_settings(spark, settings):
        patch.setattr(skew, "PROBE_FRACTION", 1.0)
        yield


@contextmanager
def tables_of_kind(request, spark) -> Iterator[str]:
    """Yield the folder for one of `DATASET_KINDS`. Edge cases use the large-data code paths and a large UTC offset."""
    if request.param == "sample":
        yield str(request.getfixturevalue("data_dir") / "sf0.001")
    elif request.param == "empty":
        yield request.getfixturevalue("empty_folder")
    else:
        with large_data_paths(spark), temporary_settings(
            spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}
        ):
            yield request.getfixturevalue("awkward_folder")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Compilation dominates the runtime on tiny tables, so using only the C1 JIT compiler is faster.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    session = build_session("orderloom-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=DATASET_KINDS)
def folder(request, spark):
    with tables_of_kind(request, spark) as dataset_dir:
        yield dataset_dir


@pytest.fixture
def as_if_large(spark):
    with large_data_paths(spark):
        yield


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
