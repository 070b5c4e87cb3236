"""Shared fixtures: the Spark session, test data, and overrides that exercise large-scale code paths on small inputs."""

import os
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

from cardsieve.operators import (
    cells,
)
from cardsieve.session import build_session
from tests.comparing import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def forbid_unscalable_plans():
    """Fail any test that collects, checkpoints or writes a cross join, nested loop join or row-at-a-time Python UDF."""

    def with_plan_check(action, get_df):
        def wrapper(instance, *args, **kwargs):
            assert not re.search(
                "CartesianProduct|NestedLoopJoin|BatchEvalPython",
                get_physical_plan(get_df(instance)),
            )
            return action(instance, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(
                DataFrame,
                name,
                with_plan_check(getattr(DataFrame, name), lambda df: df),
            )
        for name in ("parquet", "csv", "text"):
            patch.setattr(
                DataFrameWriter,
                name,
                with_plan_check(
                    getattr(DataFrameWriter, name), lambda writer: writer._df
                ),
            )
        yield


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the test data directory at a scale factor small enough to verify by brute force."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.set(key, value)
