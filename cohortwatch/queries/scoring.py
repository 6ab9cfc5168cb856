"""Queries that score requests and stored treatments with the deployed model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.operators import requests, scoring
from cohortwatch.operators.requests import REQUEST_FIELDS, REQUEST_ID
from cohortwatch.plans import corrections, serving
from cohortwatch.plans.batch_scoring import predict_from_csv
from cohortwatch.queries.inputs import (
    read_requests,
    read_treatments,
    load_release_and_records,
)
from cohortwatch.schema import RATE_HISTORY, USAGE_HISTORY
from cohortwatch.session import run_concurrently
from cohortwatch.sources.artifacts import deployed_preprocessor, deployed_release
from cohortwatch.sources.storage import job_folder, output_path
from cohortwatch.sources.tables import read_table


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and return its typed fields with defaults applied, or the invalid field names."""
    validated_df = serving.store_validated(
        read_requests(spark, data_dir), output_path(spark, "validate_requests")
    )
    return validated_df.select(
        REQUEST_ID, "error", *(field.lower() for field in REQUEST_FIELDS)
    )


def request_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise request validation errors by day, field and error type."""
    return requests.request_error_summary(
        requests.validate_requests(read_requests(spark, data_dir))
    )


def align_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's raw and scaled inputs, with one row per valid request and feature."""
    valid_df = requests.select_valid_requests(read_requests(spark, data_dir))
    return deployed_preprocessor(spark, data_dir).describe(valid_df, REQUEST_ID)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resistance probability, risk level and alert for each request."""
    release = deployed_release(spark, data_dir)
    path = output_path(spark, "score_requests")
    return serving.format_responses(
        serving.publish_responses(read_requests(spark, data_dir), release, path)
    )


def score_requests_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid requests, filling omitted history features from the stored treatments."""
    treatments_df = read_treatments(spark, data_dir)
    release, filled_df = run_concurrently(
        spark,
        lambda: deployed_release(spark, data_dir),
        lambda: scoring.fill_request_histories(
            read_requests(spark, data_dir), treatments_df
        ),
    )
    scored_df = release.score(
        filled_df.withColumn("used", F.struct(RATE_HISTORY, USAGE_HISTORY)), REQUEST_ID
    )
    return scored_df.select(
        REQUEST_ID, "used.*", scoring.reported_probability(), "risk_level"
    )


def antibiotic_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three alternative antibiotics with the lowest predicted resistance per high-risk request."""
    return scoring.antibiotic_alternatives(
        read_requests(spark, data_dir), deployed_release(spark, data_dir)
    )


def predict_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored treatment with the deployed model."""
    release, enriched_df = load_release_and_records(spark, data_dir)
    return serving.predict_treatments(
        enriched_df, release, output_path(spark, "predict_treatments")
    )


def csv_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's prediction and input features for each CSV data line, or its parse error."""
    release = deployed_release(spark, data_dir)
    lines_df = read_table(spark, data_dir, "treatment_lines")
    return predict_from_csv(
        spark, lines_df, release, output_path(spark, "csv_to_predictions")
    )


def refresh_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to the stored predictions and return records that are new or whose risk level changed."""
    release = deployed_release(spark, data_dir)
    with job_folder(spark, "refresh_predictions") as path:
        corrections.init_prediction_store(
            read_treatments(spark, data_dir), release, path
        )
        return corrections.refresh_predictions(
            read_table(spark, data_dir, "treatment_feed"), release, path
        )
