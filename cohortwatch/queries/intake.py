"""Queries for ingesting, exporting and correcting treatment records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.operators import quality
from cohortwatch.operators.ingest import SKIPPED
from cohortwatch.plans import corrections, intake
from cohortwatch.queries.inputs import read_treatments
from cohortwatch.schema import RECORD_ID, TREATMENT_COLUMNS
from cohortwatch.sources.storage import job_folder, output_path
from cohortwatch.sources.tables import read_table


def ingest_treatment_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines and return each data line's typed fields, or its error if it was quarantined."""
    lines_df = read_table(spark, data_dir, "treatment_lines")
    ingested_df = intake.ingest_lines(
        lines_df, output_path(spark, "ingest_treatment_csv")
    )
    data_lines_df = ingested_df.filter(F.col("outcome") != SKIPPED)
    return data_lines_df.select(
        "line_id", "file_name", "line_no", "error", *TREATMENT_COLUMNS
    )


def export_treatments_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the treatments table to CSV files sorted by date, then read them back."""
    path = output_path(spark, "export_treatments_csv")
    intake.export_treatments(read_treatments(spark, data_dir), path)
    return intake.read_export(spark, path)


def merge_treatment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new records, lab results and corrections, and return the merged treatments table."""
    with job_folder(spark, "merge_treatment_feed") as path:
        corrections.init_treatment_store(read_treatments(spark, data_dir), path)
        corrections.merge_feed(read_table(spark, data_dir, "treatment_feed"), path)
    return corrections.read_merged(spark, path).select(
        RECORD_ID, *TREATMENT_COLUMNS, "change", "delivery_id"
    )


def refresh_usage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to the stored 30-day usage series and return the inserted, updated and deleted rows."""
    with job_folder(spark, "refresh_usage_series") as path:
        corrections.init_usage_series_store(read_treatments(spark, data_dir), path)
        return corrections.refresh_usage_series(
            read_table(spark, data_dir, "treatment_feed"), path
        )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hospital's missing values that require imputation or exclude records from training."""
    return quality.missing_value_profile(read_treatments(spark, data_dir))
