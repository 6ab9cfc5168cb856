"""Batch inference on CSV exports: write features and one prediction per line, without refitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.operators.features import enrich, select_features
from cohortwatch.operators.ingest import ACCEPTED
from cohortwatch.operators.scoring import Release
from cohortwatch.plans.intake import ingest_csv, quarantined_lines
from cohortwatch.schema import (
    DATE,
    RATE_HISTORY,
    RECORD_ID,
    TREATMENT_COLUMNS,
    USAGE_HISTORY,
)
from cohortwatch.sources.storage import materialize, publish, write_table

LINE_LOCATION_COLUMNS = ("file_name", "line_no")
DISPLAY_COLUMNS = ("patient_id", DATE, "age", "dosage_mg", RATE_HISTORY, USAGE_HISTORY)


def predict_from_csv(
    spark: SparkSession, csv_source: DataFrame | str, release: Release, path: str
) -> DataFrame:
    """Score a DataFrame of CSV lines or the CSV files at a path, returning a prediction or error per data line.

    Imputed values and history features are computed only from this batch's accepted lines. The version directory
    contains the ``ingest`` output with its quarantine, and the ``enriched``, ``scaled`` and ``predictions`` tables.
    A rerun replaces all outputs.
    """
    with publish(spark, path) as version_dir:
        ingested_df = ingest_csv(spark, csv_source, f"{version_dir}/ingest")
        accepted_df = ingested_df.filter(F.col("outcome") == ACCEPTED)
        records = accepted_df.select(
            F.col("line_id").alias(RECORD_ID),
            *LINE_LOCATION_COLUMNS,
            *TREATMENT_COLUMNS,
        )
        enriched_df = write_table(enrich(records), f"{version_dir}/enriched")
        scaled_df = materialize(
            release.preprocessor.transform(
                enriched_df.withColumn("shown", F.struct(*DISPLAY_COLUMNS))
            )
        )
        write_table(
            select_features(scaled_df, features=release.preprocessor.features),
            f"{version_dir}/scaled",
        )
        predictions = release.score_scaled(scaled_df).select(
            F.col(RECORD_ID).alias("line_id"),
            *LINE_LOCATION_COLUMNS,
            "shown.*",
            "probability",
            "prediction",
            "risk_level",
        )
        errors = quarantined_lines(ingested_df).drop("line_text")
        return write_table(
            errors.unionByName(predictions, allowMissingColumns=True),
            f"{version_dir}/predictions",
        )
