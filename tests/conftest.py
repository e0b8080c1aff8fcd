import os

import pytest

from rosterspark.session import build_session
from rosterspark.sources.store import Store
from rosterspark.sources.tables import Tables
from tests.messy import generate_messy_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Share the codegen cache across the suite's hundreds of small queries.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        # This zone's DST transitions occur at midnight, exposing session time zone dependencies.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("messy")
    for name, rows in generate_messy_tables(seed=1).items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.fixture
def messy(spark, messy_dir):
    return Tables(spark, messy_dir)


@pytest.fixture
def as_if_large(monkeypatch):
    """Force filtering of stored rows by batch keys, which normally applies only to large stores."""
    monkeypatch.setattr("rosterspark.sources.store.SMALL_BYTES", 0)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")
