"""Streaming jobs that score prediction requests and monitor the scoring service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortwatch.operators.scoring import Release, hourly_activity, score_requests
from cohortwatch.plans.serving import RESPONSE_SCHEMA, build_response_rows
from cohortwatch.streaming.sinks import (
    append_rows,
    publish_aggregate,
    read_appended,
    read_current,
)

ACTIVITY_SCHEMA = (
    "hour_start timestamp_ntz, requests long, invalid long, low long, medium long, high long, "
    "mean_probability double"
)


def score_stream(
    requests: DataFrame, release: Release, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append a response for each request, quarantining invalid ones. The query is stateless and needs no shuffle."""
    return append_rows(build_response_rows(requests, release), path, "valid", interval)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read all committed responses, as input to ``format_responses`` and ``quarantined_requests``."""
    return read_appended(spark, path, RESPONSE_SCHEMA)


def request_monitor_stream(
    requests: DataFrame, release: Release, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly request counts by validity and risk level. The state is one row per hour."""
    return publish_aggregate(
        hourly_activity(score_requests(requests, release)),
        lambda df: df,
        path,
        interval,
    )


def read_activity(spark: SparkSession, path: str) -> DataFrame:
    """Read the current hourly request counts."""
    return read_current(spark, path, ACTIVITY_SCHEMA)
