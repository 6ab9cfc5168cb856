import os
from contextlib import chdir

import pytest
from pyspark.sql import DataFrameWriter

from cohortwatch.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Start Spark outside the repository so that, as on a cluster, workers cannot import the package.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session(
            "local[*]",
            {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory, small_data):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), small_data)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-data code paths on small inputs by disabling broadcast joins and partition coalescing."""
    configure("spark.cohortwatch.broadcastBytes", "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write, since a job often returns only a scan of its output."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
