"""Streaming updates of the early-warning alerts and the monthly trend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortwatch.operators.revisions import (
    VERSION_COLUMNS,
    with_initial_version,
    apply_trend_deltas,
    find_revisions,
    to_signed_records,
)
from cohortwatch.operators.rows import filter_non_null
from cohortwatch.operators.surveillance import (
    count_cases,
    count_daily_cases,
    monthly_trend,
    recent_rate,
    roll_up_to_segments,
)
from cohortwatch.schema import DATE, RECORD_ID, STATUS
from cohortwatch.session import cached, run_concurrently
from cohortwatch.sources.storage import latest_version, publish, write_table
from cohortwatch.streaming.sinks import (
    fold_batches,
    publish_aggregate,
    read_current,
    read_state,
    state_table,
)

ALERT_SCHEMA = (
    "segment string, latest_date date, recent_total long, recent_resistant long, recent_pct double, "
    "alert_level string"
)
TREND_SCHEMA = "segment string, month_label string, total long, resistant long, resistant_pct double"
CASE_COLUMNS = ("region", DATE, STATUS)
VERSIONED_CASE_COLUMNS = (RECORD_ID, *VERSION_COLUMNS, *CASE_COLUMNS)


def alert_stream(
    treatments: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Publish each segment's 30-day alert after every batch. The state is one row per region and day."""
    daily_counts_df = count_cases(filter_non_null(treatments, DATE), "region", DATE)
    return publish_aggregate(
        daily_counts_df, lambda df: recent_rate(roll_up_to_segments(df)), path, interval
    )


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the current alerts."""
    return read_current(spark, path, ALERT_SCHEMA)


def corrected_trend_stream(
    treatments: DataFrame,
    change_feed: DataFrame,
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the monthly trend of stored ``treatments`` from a change feed.

    The first run writes the trend and each record's case columns, bucketed by record ID. Each batch then adds the
    latest record versions to the trend and retracts the superseded ones, reading only the affected buckets.
    """
    spark = treatments.sparkSession
    initial_cases_df = with_initial_version(treatments).select(*VERSIONED_CASE_COLUMNS)
    cases_table = state_table(path, "cases", initial_cases_df.schema, [RECORD_ID])
    if latest_version(spark, path) is None:
        with publish(spark, path) as initial_version:
            run_concurrently(
                spark,
                lambda: write_table(
                    monthly_trend(count_daily_cases(treatments)),
                    f"{initial_version}/rows",
                ),
                lambda: cases_table.create(
                    initial_cases_df, treatments.count(), initial_version
                ),
            )

    def update_state(
        batch_df: DataFrame, previous_version: str, new_version: str
    ) -> None:
        session = batch_df.sparkSession
        with cached(batch_df):
            affected_buckets = cases_table.part(session, previous_version, batch_df)
            revisions_df = write_table(
                find_revisions(affected_buckets.rows, batch_df),
                f"{new_version}/revisions",
            )
        trend_df = read_state(session, previous_version, "rows", TREND_SCHEMA)
        run_concurrently(
            session,
            lambda: write_table(
                apply_trend_deltas(
                    trend_df, to_signed_records(revisions_df, CASE_COLUMNS)
                ),
                f"{new_version}/rows",
            ),
            lambda: cases_table.upsert(
                affected_buckets,
                revisions_df.drop("previous"),
                [RECORD_ID],
                new_version,
            ),
        )

    return fold_batches(
        change_feed.select(*VERSIONED_CASE_COLUMNS), update_state, path, interval
    )


def read_trend(spark: SparkSession, path: str) -> DataFrame:
    """Read the current monthly trend."""
    return read_current(spark, path, TREND_SCHEMA)
