"""Shared fixtures for the SparkSession, test tables, and forcing large-data code paths."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from unwide.operators import skew
from unwide.runtime import report_frame
from unwide.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables():
    """Return the directory of the registrar tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: report_frame(spark, rows, schema)


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session config values."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable auto-broadcast joins and partition coalescing, and lower the hot-key thresholds."""
    monkeypatch.setattr(skew, "LOOKUP_SLICE_ROWS", 3)
    monkeypatch.setattr(skew, "PRODUCT_SLICE_ROWS", 3)
    changes = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, changes):
        yield
