"""Streaming queries that replay a full stored table in micro-batches and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.operators.ingest import summarise_files
from cohortwatch.plans.serving import format_responses
from cohortwatch.sources.artifacts import deployed_release
from cohortwatch.sources.storage import job_folder
from cohortwatch.sources.tables import read_table, replay_table
from cohortwatch.streaming import history, intake, requests, surveillance


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream and return the responses."""
    release = deployed_release(spark, data_dir)
    with job_folder(spark, "score_stream") as path:
        requests.score_stream(
            replay_table(spark, data_dir, "scoring_requests"), release, path
        ).awaitTermination()
    return format_responses(requests.read_responses(spark, path))


def request_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed requests per hour by validity and risk level."""
    release = deployed_release(spark, data_dir)
    stream_df = replay_table(spark, data_dir, "scoring_requests")
    with job_folder(spark, "request_monitor_stream") as path:
        requests.request_monitor_stream(stream_df, release, path).awaitTermination()
    return requests.read_activity(spark, path)


def alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each segment's early-warning alert from the treatment stream."""
    stream_df = replay_table(spark, data_dir, "treatments", surveillance.CASE_COLUMNS)
    with job_folder(spark, "alert_stream") as path:
        surveillance.alert_stream(stream_df, path).awaitTermination()
    return surveillance.read_alerts(spark, path)


def corrected_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly trend from a stream of new records, lab results and corrections."""
    treatments_df = read_table(spark, data_dir, "treatments")
    feed_df = replay_table(
        spark, data_dir, "treatment_feed", surveillance.VERSIONED_CASE_COLUMNS
    )
    with job_folder(spark, "corrected_trend_stream") as path:
        surveillance.corrected_trend_stream(
            treatments_df, feed_df, path
        ).awaitTermination()
    return surveillance.read_trend(spark, path)


def history_feature_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the rolling rate and usage features per region, hospital and antibiotic from the treatment stream."""
    stream_df = replay_table(spark, data_dir, "treatments", history.INPUT_COLUMNS)
    with job_folder(spark, "history_feature_stream") as path:
        history.history_feature_stream(stream_df, path).awaitTermination()
    return history.read_histories(spark, path)


def ingest_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of CSV lines and return an ingestion summary for each file."""
    with job_folder(spark, "ingest_csv_stream") as path:
        intake.ingest_csv_stream(
            replay_table(spark, data_dir, "treatment_lines"), path
        ).awaitTermination()
    return summarise_files(intake.read_streamed_lines(spark, path))
