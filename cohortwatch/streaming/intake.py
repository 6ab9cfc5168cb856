"""Streaming ingestion of CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortwatch.plans.intake import INGESTED_SCHEMA, prepare_lines_for_storage
from cohortwatch.streaming.sinks import append_rows, read_appended


def ingest_csv_stream(
    lines: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append lines partitioned by outcome (accepted, quarantined or skipped), in one commit per batch."""
    return append_rows(prepare_lines_for_storage(lines), path, "outcome", interval)


def read_streamed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all ingested lines, as input to ``accepted_records``, ``quarantined_lines`` and ``summarise_files``."""
    return read_appended(spark, path, INGESTED_SCHEMA)
