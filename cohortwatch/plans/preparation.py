"""Feature preparation: fit preprocessing state for training, or apply saved state for inference."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.operators.encoding import (
    Vocabulary,
    apply_label_codes,
    fit_label_codes,
)
from cohortwatch.operators.features import (
    REGION_NAME,
    Preprocessor,
    enrich,
    select_features,
)
from cohortwatch.operators.scaling import apply_scaler, fit_scaler
from cohortwatch.operators.split import TRAIN, TRAIN_FRACTION, find_holdout
from cohortwatch.schema import DATE, LABEL
from cohortwatch.session import run_concurrently
from cohortwatch.sources.artifacts import save_scaler, save_splits, save_vocabulary
from cohortwatch.sources.storage import publish, create_scratch_folder, write_table


class InferenceFeatures(NamedTuple):
    """Scaled model inputs and human-readable enriched records for one batch."""

    scaled: DataFrame
    enriched: DataFrame


def build_features(treatments: DataFrame, folder: str) -> DataFrame:
    """Enrich and label-encode records, fitting the vocabularies on them and saving those to ``folder``."""
    vocabulary, enriched_df = run_concurrently(
        treatments.sparkSession,
        lambda: Vocabulary.of(save_vocabulary(fit_label_codes(treatments), folder)),
        lambda: enrich(treatments),
    )
    return apply_label_codes(enriched_df, vocabulary, fitted_on_rows=True)


def split_features(
    treatments: DataFrame, folder: str, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Return the unscaled features from ``build_features`` with each record's label and ``split``."""
    encoded_df, holdout = run_concurrently(
        treatments.sparkSession,
        lambda: build_features(treatments, folder),
        lambda: find_holdout(treatments, train_fraction),
    )
    return select_features(
        encoded_df.withColumn("split", holdout.split), "split", LABEL, DATE, REGION_NAME
    )


def prepare_training(
    treatments: DataFrame,
    path: str,
    train_fraction: float = TRAIN_FRACTION,
    source: str | None = None,
) -> str:
    """Publish scaled train and test features with their fitted state, and return the version folder.

    Imputation values and vocabularies are fitted on all records; only the scaler is limited to the train split.
    """
    spark = treatments.sparkSession
    with publish(spark, path, source) as folder:
        # Materialize partitioned by split so the joins run once and the scaler reads only the train partition.
        unscaled_df = write_table(
            split_features(treatments, folder, train_fraction),
            f"{create_scratch_folder(spark)}/rows",
            ["split"],
        )
        scaler = fit_scaler(unscaled_df.filter(F.col("split") == TRAIN))
        run_concurrently(
            spark,
            lambda: save_splits(apply_scaler(unscaled_df, scaler), folder),
            lambda: save_scaler(spark, scaler, folder),
        )
    return folder


def _build_model_inputs(
    enriched_df: DataFrame, preprocessor: Preprocessor
) -> DataFrame:
    return select_features(
        preprocessor.transform(enriched_df), features=preprocessor.features
    )


def prepare_inference(
    treatments: DataFrame, preprocessor: Preprocessor
) -> InferenceFeatures:
    """Build inference features using the saved feature order, encodings and scaler, without refitting them."""
    enriched_df = enrich(treatments)
    return InferenceFeatures(
        _build_model_inputs(enriched_df, preprocessor), enriched_df
    )


def publish_inference(
    treatments: DataFrame, preprocessor: Preprocessor, path: str
) -> str:
    """Publish the ``enriched`` and ``scaled`` tables of ``prepare_inference``, and return the version folder."""
    with publish(treatments.sparkSession, path) as folder:
        enriched_df = write_table(enrich(treatments), f"{folder}/enriched")
        write_table(_build_model_inputs(enriched_df, preprocessor), f"{folder}/scaled")
    return folder


def read_inference(spark: SparkSession, folder: str) -> InferenceFeatures:
    """Read both tables from a version folder written by ``publish_inference``."""
    return InferenceFeatures(
        *(spark.read.parquet(f"{folder}/{name}") for name in InferenceFeatures._fields)
    )
