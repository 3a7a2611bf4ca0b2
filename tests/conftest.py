"""Shared Spark session and dataset fixtures."""

import os

import pytest
from pyspark import Accumulator
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from chattermap.session import build_session
from chattermap.sources.inputs import Dataset
from chattermap.sources.tables import Output
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_session(
        {
            # Allow two attempts per task so that tests can inject a task failure.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a DST time zone and small Arrow batches to expose code that depends on either.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "257",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        }
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL settings for one test."""
    original_values = {}

    def override_settings(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def scans(spark, monkeypatch) -> dict[str, Accumulator]:
    """Count the full scans of each input table that a test opens."""
    counters, original_read = {}, Dataset._read

    def read_and_count_scans(dataset: Dataset, table: str, fields):
        df = original_read(dataset, table, fields)
        fraction = 1 / df.count()
        counter = counters.setdefault(table, spark.sparkContext.accumulator(0.0))
        return df.where(
            F.udf(lambda: not counter.add(fraction), "boolean").asNondeterministic()()
        )

    monkeypatch.setattr(Dataset, "_read", read_and_count_scans)
    return counters


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return datasets.write(
        tmp_path_factory.mktemp("odd"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    token_vectors = datasets.make_edge_case_tables()["token_vectors"]
    return datasets.write(tmp_path_factory.mktemp("empty"), token_vectors=token_vectors)
