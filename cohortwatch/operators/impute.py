"""Imputation for numeric columns. Null and NaN both count as missing; absent columns are skipped."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.numbers import fill_null, nan_to_null
from cohortwatch.operators.ranks import compute_exact_medians
from cohortwatch.session import run_concurrently


def _select_non_missing(rows: DataFrame, column: str) -> DataFrame:
    return rows.select(column).filter(F.col(column).isNotNull() & ~F.isnan(column))


def compute_median(rows: DataFrame, column: str) -> float | None:
    """Return the exact median of the non-missing values."""
    return compute_exact_medians(_select_non_missing(rows, column))[column]


def compute_mode(rows: DataFrame, column: str) -> float | None:
    """Return the most frequent non-missing value, choosing the smallest on ties."""
    mode_row = (
        _select_non_missing(rows, column)
        .groupBy(column)
        .count()
        .orderBy(F.desc("count"), column)
        .first()
    )
    return mode_row[column] if mode_row else None


def fill_missing(rows: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls and NaNs with each column's fill value."""
    return rows.withColumns(
        {
            name: fill_null(nan_to_null(name), fill_value)
            for name, fill_value in fill_values.items()
        }
    )


def impute_median(rows: DataFrame, column: str) -> DataFrame:
    """Impute missing values with the exact median."""
    return (
        fill_missing(rows, {column: compute_median(rows, column)})
        if column in rows.columns
        else rows
    )


def impute_median_approx(
    rows: DataFrame, column: str, rank_error: float = 0.0002
) -> DataFrame:
    """Impute missing values with an observed value within ``rank_error`` of the median rank, found in one pass."""
    if column not in rows.columns:
        return rows
    median = _select_non_missing(rows, column).agg(
        F.percentile_approx(column, 0.5, round(1 / rank_error))
    )
    return fill_missing(rows, {column: median.first()[0]})


def impute_mode(rows: DataFrame, column: str) -> DataFrame:
    """Impute missing values with the most frequent value."""
    return (
        fill_missing(rows, {column: compute_mode(rows, column)})
        if column in rows.columns
        else rows
    )


def impute_mean(rows: DataFrame, column: str, fallback: float = 0.0) -> DataFrame:
    """Impute missing values with the mean, or with ``fallback`` if all values are missing."""
    if column not in rows.columns:
        return rows
    mean = _select_non_missing(rows, column).agg(fill_null(F.avg(column), fallback))
    return fill_missing(rows, {column: mean.first()[0]})


def compute_treatment_fill_values(treatments: DataFrame) -> dict[str, float | None]:
    """Compute the imputation values for age (median) and dosage (mode)."""
    age, dosage = run_concurrently(
        treatments.sparkSession,
        lambda: compute_median(treatments, "age"),
        lambda: compute_mode(treatments, "dosage_mg"),
    )
    return {"age": age, "dosage_mg": dosage}
