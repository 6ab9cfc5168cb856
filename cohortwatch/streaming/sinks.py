"""Three streaming sinks, each of which recovers from a restart without data loss or duplicates.

With a trigger ``interval`` such as '1 minute', a query runs until it is stopped. Without one, it processes
all available data and terminates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cohortwatch.session import (
    SHUFFLE_PARTITIONS,
    with_isolated_session,
    create_small_dataframe,
)
from cohortwatch.sources.buckets import BucketedTable
from cohortwatch.sources.storage import (
    RollingOutput,
    exists,
    is_built_from,
    latest_version,
    write_table,
)

# Number of its own output versions that a running job retains, so that slow readers can finish.
KEPT_VERSIONS = 30

# Daily and hourly aggregates are tiny, and each state partition costs one file commit per batch.
STATE_PARTITIONS_SETTING = "spark.cohortwatch.statePartitions"
DEFAULT_STATE_PARTITIONS = 4


def _start_query(
    writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{path}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def append_rows(
    df: DataFrame, path: str, partition_by: str, interval: str | None
) -> StreamingQuery:
    """Append to a Parquet table. The file sink's metadata log prevents duplicates when a batch is replayed."""
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(partition_by)
        .option("path", f"{path}/rows")
    )
    return _start_query(writer, path, interval)


def read_appended(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the rows that ``append_rows`` has committed so far."""
    if not exists(spark, f"{path}/rows"):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(f"{path}/rows")


def publish_aggregate(
    aggregate_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    interval: str | None,
) -> StreamingQuery:
    """Maintain a small aggregate in Spark's state store; after each batch, apply ``transform`` and publish it."""
    output = RollingOutput(path, KEPT_VERSIONS)

    def publish_result(result_df: DataFrame, _: int) -> None:
        with output.publish(result_df.sparkSession) as folder:
            write_table(transform(result_df), f"{folder}/rows")

    num_partitions = aggregate_df.sparkSession.conf.get(
        STATE_PARTITIONS_SETTING, str(DEFAULT_STATE_PARTITIONS)
    )
    stream_df = with_isolated_session(
        aggregate_df, {SHUFFLE_PARTITIONS: num_partitions}
    )
    return _start_query(
        stream_df.writeStream.outputMode("complete").foreachBatch(publish_result),
        path,
        interval,
    )


def fold_batches(
    df: DataFrame,
    update_state: Callable[[DataFrame, str | None, str], None],
    path: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``update_state(batch_df, previous_version, new_version)`` per batch and publish the new version folder.

    Each version records its batch ID, so replaying a batch after a restart is idempotent.
    """
    output = RollingOutput(path, KEPT_VERSIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        source_id = f"batch-{batch_id}"
        previous_version = latest_version(spark, path)
        if not is_built_from(spark, previous_version, source_id):
            with output.publish(spark, source_id) as new_version:
                update_state(batch_df, previous_version, new_version)

    return _start_query(df.writeStream.foreachBatch(process_batch), path, interval)


def state_table(
    path: str, name: str, schema: StructType | str, keys: Sequence[str]
) -> BucketedTable:
    """Return a keyed state table for ``fold_batches``. Replaced buckets expire with the versions referencing them."""
    return BucketedTable(path, name, schema, keys, KEPT_VERSIONS + 1)


def read_state(
    spark: SparkSession, folder: str | None, name: str, schema: StructType | str
) -> DataFrame:
    """Read a table from a version folder, or return an empty DataFrame if no version exists yet."""
    return (
        spark.read.schema(schema).parquet(f"{folder}/{name}")
        if folder
        else create_small_dataframe(spark, [], schema)
    )


def read_current(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a job's latest published result, or return an empty DataFrame if there is none yet."""
    return read_state(spark, latest_version(spark, path), "rows", schema)
