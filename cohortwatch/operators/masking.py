"""Masking of known values to evaluate imputation accuracy."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.numbers import nan_to_null
from cohortwatch.operators.impute import compute_treatment_fill_values
from cohortwatch.operators.ranks import compute_order_statistics
from cohortwatch.schema import RECORD_ID

IMPUTED_COLUMNS = ("age", "dosage_mg")


def _build_mask_conditions(
    df: DataFrame, hashes: dict[str, Column], fraction: float
) -> dict[str, Column]:
    """For each named hash, build a condition selecting the ``fraction`` of rows with the lowest hash values."""

    def get_cutoff_ranks(count: int) -> list[int]:
        num_masked = round(Fraction(str(fraction)) * count)
        return [num_masked - 1] if num_masked else []

    thresholds = compute_order_statistics(
        df.select(*(row_hash.alias(name) for name, row_hash in hashes.items())),
        get_cutoff_ranks,
    )
    return {
        name: row_hash <= thresholds[name][0] if thresholds[name] else F.lit(False)
        for name, row_hash in hashes.items()
    }


def mask_values(
    df: DataFrame,
    columns: Sequence[str] = IMPUTED_COLUMNS,
    fraction: float = 0.05,
    seed: int = 1,
    row_key: str = RECORD_ID,
) -> DataFrame:
    """Set exactly ``fraction`` of each column's values to null, and flag them in ``<column>_masked``.

    The count is rounded half to even. Rows are sampled by a hash of the seed, the column name and the
    integer ``row_key``, so the sample is independent of partitioning and row order. The hash is
    collision-free for 64-bit keys, so there are no ties at the threshold.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The masked fraction must lie between 0 and 1, not {fraction}."
        )
    hashes = {
        name: F.xxhash64(F.lit(seed), F.lit(name), F.col(row_key).cast("long"))
        for name in columns
    }
    mask_conditions = _build_mask_conditions(df, hashes, fraction)
    return df.withColumns(
        {name: F.when(~mask_conditions[name], nan_to_null(name)) for name in columns}
        | {f"{name}_masked": mask_conditions[name] for name in columns}
    )


def imputation_error(
    treatments: DataFrame, fraction: float = 0.05, seed: int = 1
) -> DataFrame:
    """Mask ages and dosages, compute fill values from the rest, and compare them with the ground truth."""
    ground_truth_cols = {f"{name}_truth": nan_to_null(name) for name in IMPUTED_COLUMNS}
    masked = mask_values(
        treatments.withColumns(ground_truth_cols), IMPUTED_COLUMNS, fraction, seed
    )

    def build_error_metrics(name: str, fill_value: Column) -> Column:
        actual = F.when(F.col(f"{name}_masked"), F.col(f"{name}_truth"))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(f"{name}_masked").alias("masked"),
            F.count(actual).alias("compared"),
            fill_value.alias("fill_value"),
            F.avg(F.abs(actual - fill_value)).alias("mae"),
            F.avg((actual == fill_value).cast("int")).alias("exact_share"),
        )

    column_metrics = [
        build_error_metrics(name, F.lit(fill_value).cast("double"))
        for name, fill_value in compute_treatment_fill_values(masked).items()
    ]
    return masked.agg(F.array(*column_metrics).alias("errors")).select(
        F.inline("errors")
    )
