"""SparkSession setup and utilities."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with project defaults. ``master`` falls back to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("cohortwatch")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording a Python call site for every column expression doubles the cost of building plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map=defaults | (conf or {})).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def with_isolated_session(rows: DataFrame, conf: dict[str, str]) -> DataFrame:
    """Bind ``rows`` to a new session so that the SQL config overrides in ``conf`` do not affect other jobs."""
    parent_session = rows.sparkSession
    view_name = f"cohortwatch_{uuid.uuid4().hex}"
    isolated_session = parent_session.newSession()
    for key, value in (
        parent_session.conf.getAll | conf
    ).items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{isolated_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        parent_session.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> tuple:
    """Run independent steps in threads so their Spark jobs share the cluster, and return the results in order."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return tuple(future.result() for future in futures)


@contextmanager
def cached[Rows: (DataFrame, RDD)](rows: Rows) -> Iterator[Rows]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so Spark can use it without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ensure_min_partitions(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores, to parallelize expensive per-row work.

    Large inputs already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, partition_key)
    )
