"""Feature engineering: transform treatment records into model inputs.

Imputation values and history features are always computed from the input table. Category codes and scaling
are fitted once and stored with the model as a ``Preprocessor``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.dates import extract_calendar_features
from cohortwatch.functions.labels import map_label
from cohortwatch.functions.numbers import nan_to_null
from cohortwatch.operators.encoding import Vocabulary, apply_label_codes
from cohortwatch.operators.history import (
    ALL_DAYS_FILTER,
    join_rate,
    join_usage,
    build_rate_lookup,
    build_usage_lookup,
)
from cohortwatch.operators.impute import fill_missing, compute_treatment_fill_values
from cohortwatch.operators.scaling import Scaler, apply_scaler, require_features
from cohortwatch.schema import DATE, FEATURES, LABEL, RECORD_ID
from cohortwatch.session import run_concurrently, ensure_min_partitions

# The original region string, kept for reports after the ``region`` feature has been encoded.
REGION_NAME = "region_name"


def enrich(treatments: DataFrame, on_days: Column | str = ALL_DAYS_FILTER) -> DataFrame:
    """Add the label and calendar, usage and rate features, and impute ages and dosages. Strings are not encoded.

    Only records whose date matches ``on_days`` are returned, but imputation and history features use all records.
    """
    usage, rates, fill_values = run_concurrently(
        treatments.sparkSession,
        lambda: build_usage_lookup(treatments, on_days=on_days),
        lambda: build_rate_lookup(treatments),
        lambda: compute_treatment_fill_values(treatments),
    )
    joined_df = join_rate(
        join_usage(ensure_min_partitions(treatments.filter(on_days), RECORD_ID), usage),
        rates,
    )
    derived_cols = {
        LABEL: map_label(),
        REGION_NAME: F.col("region"),
        "duration_days": nan_to_null("duration_days"),
    }
    return (
        fill_missing(joined_df, fill_values)
        .withColumns(derived_cols | extract_calendar_features(DATE))
        .drop("was_filled", "history_date")
    )


def select_features(
    df: DataFrame, *extra_cols: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Select the record id, ``extra_cols`` and features. Patient and outcome columns are never model inputs."""
    return df.selectExpr(
        RECORD_ID, *extra_cols, *(f"double({name}) AS {name}" for name in features)
    )


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add the ``features`` vector for MLlib. It has no metadata, so category codes are treated as continuous."""
    require_features(df, features)
    return df.withColumn("features", array_to_vector(F.array(*features)))


@dataclass(frozen=True)
class Preprocessor:
    """The fitted vocabulary and scaler that transform enriched rows into model inputs."""

    vocabulary: Vocabulary
    scaler: Scaler

    @property
    def features(self) -> list[str]:
        """The feature names in slot order."""
        return [scale.feature_name for scale in self.scaler]

    def encode(self, df: DataFrame, row_key: str = RECORD_ID) -> DataFrame:
        """Label-encode the categorical columns."""
        require_features(df, self.features)
        return apply_label_codes(df, self.vocabulary, row_key=row_key).drop("unseen")

    def transform(self, df: DataFrame, row_key: str = RECORD_ID) -> DataFrame:
        """Replace every feature with its encoded and scaled value."""
        return apply_scaler(self.encode(df, row_key), self.scaler)

    def describe(self, df: DataFrame, row_key: str = RECORD_ID) -> DataFrame:
        """Return model inputs in long format: one row per input row and slot, with values before and after scaling."""
        raw_values = F.array(*self.features).cast("array<double>")
        scaled_df = apply_scaler(
            self.encode(df, row_key).withColumn("_raw", raw_values), self.scaler
        )
        slots = F.arrays_zip(
            F.lit([scale.slot for scale in self.scaler]),
            F.lit(self.features),
            "_raw",
            F.array(*self.features),
        )
        return scaled_df.select(
            row_key,
            F.inline(slots).alias("slot", "feature_name", "raw_value", "scaled_value"),
        )
