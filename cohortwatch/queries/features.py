"""Queries for individual feature preparation steps and the end-to-end pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.functions.numbers import nan_to_null
from cohortwatch.operators import (
    encoding,
    history,
    impute,
    masking,
    quality,
    scaling,
    split,
)
from cohortwatch.operators.explain import BACKGROUND_ROWS, REVIEW_ROWS
from cohortwatch.operators.features import enrich, select_features
from cohortwatch.operators.lookup import WEIGHT_COLUMN
from cohortwatch.plans import preparation
from cohortwatch.queries.inputs import read_treatments
from cohortwatch.schema import (
    CATEGORIES,
    DATE,
    FEATURES,
    LABEL,
    RATE_HISTORY,
    RECORD_ID,
    USAGE_HISTORY,
)
from cohortwatch.session import run_concurrently
from cohortwatch.sources import artifacts
from cohortwatch.sources.storage import job_folder, output_path
from cohortwatch.sources.tables import read_table


def impute_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the exact median and missing dosages with the mode."""
    treatments = read_treatments(spark, data_dir)
    flagged_df = treatments.select(
        RECORD_ID,
        "age",
        "dosage_mg",
        nan_to_null("age").isNull().alias("age_was_missing"),
        nan_to_null("dosage_mg").isNull().alias("dosage_was_missing"),
    )
    return impute.fill_missing(
        flagged_df, impute.compute_treatment_fill_values(treatments)
    )


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with a single-pass approximate median."""
    ages_df = read_treatments(spark, data_dir).select(
        RECORD_ID, "age", nan_to_null("age").isNull().alias("was_missing")
    )
    return impute.impute_median_approx(ages_df, "age")


def mask_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask a reproducible random 5% of ages and 5% of dosages."""
    masked_df = masking.mask_values(read_treatments(spark, data_dir))
    return masked_df.select(
        RECORD_ID,
        "age",
        "dosage_mg",
        "age_masked",
        F.col("dosage_mg_masked").alias("dosage_masked"),
    )


def imputation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure age and dosage imputation error against deliberately masked values."""
    return masking.imputation_error(read_treatments(spark, data_dir))


def region_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's daily resistance rate, its 30-day rolling mean, and that mean lagged by one observed day."""
    return history.rate_series(read_treatments(spark, data_dir)).drop(WEIGHT_COLUMN)


def hospital_usage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prescriptions per hospital and antibiotic, their 30-day sum, and that sum lagged by one observed day."""
    return history.usage_series(read_treatments(spark, data_dir))


def add_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lagged 30-day regional resistance rate for each record."""
    return history.add_rate_history(read_treatments(spark, data_dir)).select(
        RECORD_ID, RATE_HISTORY, "was_filled"
    )


def add_usage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lagged 30-day prescription count for each record's hospital and antibiotic."""
    return history.add_usage_history(read_treatments(spark, data_dir)).select(
        RECORD_ID, "history_date", USAGE_HISTORY
    )


def add_rate_history_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rate history with a lag that is not partitioned by region, for models trained that way."""
    history_df = history.add_rate_history(
        read_treatments(spark, data_dir), scope="global"
    )
    return history_df.select(RECORD_ID, RATE_HISTORY, "was_filled")


def add_usage_history_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage history with a lag that is not partitioned by hospital or antibiotic, for models trained that way."""
    return history.add_usage_history(
        read_treatments(spark, data_dir), scope="global"
    ).select(RECORD_ID, USAGE_HISTORY)


def history_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records that receive another group's history when the lag crosses group boundaries."""
    return history.history_leakage(read_treatments(spark, data_dir))


def stale_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per hospital whose usage history ended more than 30 days before their treatment date."""
    return history.stale_histories(read_treatments(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all records chronologically and assign the latest 20% to the holdout set."""
    return split.chronological_split(
        read_treatments(spark, data_dir).select(RECORD_ID, DATE)
    )


def split_cutoff_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a whole-day cutoff at the approximate 80th percentile date, and the resulting split sizes."""
    return split.whole_day_cutoff(read_treatments(spark, data_dir))


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest 500 holdout records, the first 100 of which form the SHAP background set."""
    return split.select_explanation_rows(
        read_treatments(spark, data_dir).select(RECORD_ID, DATE),
        REVIEW_ROWS,
        BACKGROUND_ROWS,
    )


def fit_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return the vocabularies of the six categorical columns."""
    with job_folder(spark, "fit_label_codes") as folder:
        return artifacts.save_vocabulary(
            encoding.fit_label_codes(read_treatments(spark, data_dir)), folder
        )


def apply_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode deduplicated feed deliveries using vocabularies fitted on the treatment table."""
    vocabulary = encoding.Vocabulary.of(fit_label_codes(spark, data_dir))
    deliveries_df = read_table(spark, data_dir, "treatment_feed").select(
        "delivery_id", RECORD_ID, *CATEGORIES
    )
    return encoding.apply_label_codes(
        deliveries_df.distinct(), vocabulary, row_key="delivery_id"
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary values, which the deployed model silently encodes as its first category."""
    return encoding.unseen_categories(
        read_treatments(spark, data_dir),
        artifacts.load_deployed_vocabulary(spark, data_dir),
    )


def enrich_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's label and human-readable features: imputed and enriched, but not encoded."""
    return enrich(read_treatments(spark, data_dir)).select(
        RECORD_ID, DATE, LABEL, *FEATURES
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unscaled feature table with its label column."""
    with job_folder(spark, "build_features") as folder:
        return select_features(
            preparation.build_features(read_treatments(spark, data_dir), folder), LABEL
        )


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, save and return each feature's mean and standard deviation on the train split."""
    with job_folder(spark, "fit_scaler") as folder:
        features_df = preparation.split_features(
            read_treatments(spark, data_dir), folder
        )
        return artifacts.save_scaler(
            spark,
            scaling.fit_scaler(features_df.filter(F.col("split") == split.TRAIN)),
            folder,
        )


def prepare_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the train and test splits with scaled features and labels."""
    folder = preparation.prepare_training(
        read_treatments(spark, data_dir), output_path(spark, "prepare_training")
    )
    return select_features(artifacts.load_splits(spark, folder), "split", LABEL)


def prepare_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features encoded and scaled by the deployed preprocessor, publishing them with the enriched table."""
    preprocessor = artifacts.deployed_preprocessor(spark, data_dir)
    path = output_path(spark, "prepare_inference")
    folder = preparation.publish_inference(
        read_treatments(spark, data_dir), preprocessor, path
    )
    return preparation.read_inference(spark, folder).scaled


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's monthly drift from the deployed model's statistics."""
    preprocessor, enriched_df = run_concurrently(
        spark,
        lambda: artifacts.deployed_preprocessor(spark, data_dir),
        lambda: enrich(read_treatments(spark, data_dir)),
    )
    return quality.feature_drift(
        preprocessor.transform(enriched_df), preprocessor.features
    )
