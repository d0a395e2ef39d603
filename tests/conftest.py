"""Shared test fixtures."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from cartlens.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import create_large_scale_plan_session, write_raw_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session whose time zone has a midnight DST gap, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        # Fail any test whose join degenerates into a Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.driver.memory": "8g",
        # Thousands of tiny jobs run faster without the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("cartlens-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scattered(spark):
    return create_large_scale_plan_session(spark)


@pytest.fixture(scope="session")
def data_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that injects and expects a failure before a function's nth call."""

    @contextmanager
    def inject_failure(module, name, call=1):
        original = getattr(module, name)
        call_counter = count(1)

        def fail_on_call(*args, **kwargs):
            if next(call_counter) == call:
                raise RuntimeError("stopped by the test")
            return original(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(module, name, fail_on_call)
            yield

    return inject_failure
