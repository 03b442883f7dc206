"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from stockwright import Dataset, build_session
from stockwright.operators.scan import SLICE_ROWS_SETTING
from stockwright.session import make_unique_name
from stockwright.sources.catalog import Schema
from tests import awkward_data, support


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "stockwright-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dirs() -> Path:
    """Return the folder containing the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_dirs) -> str:
    return str(sample_dirs / "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return awkward_data.generate_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_rows) -> str:
    return support.write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Dataset:
    return Dataset.from_parquet(spark, awkward_dir)


@pytest.fixture
def schema(spark, tmp_path) -> Schema:
    """Return a new, empty schema."""
    return Schema(spark, make_unique_name("test"), str(tmp_path / "schema"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return support.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tiny_slices(spark):
    """Lower the per-task row limit so that keys are split across tasks, as they are at scale."""
    with support.settings(spark, {SLICE_ROWS_SETTING: "12"}):
        yield


@pytest.fixture
def joins_as_at_scale(spark):
    """Disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with support.settings(spark, overrides):
        yield
