"""Standard scaling using the population standard deviation.

MLlib's scaler uses the sample standard deviation and operates on vectors, which cannot hold null feature values.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.operators.rows import unpivot_by_slot
from cohortwatch.schema import FEATURES
from cohortwatch.session import create_small_dataframe

SCALER_SCHEMA = (
    "feature_name string, slot int, train_values long, center double, spread double"
)
MAX_FEATURES = 1_000

# Relative tolerance for floating-point error, e.g. between the mean of identical rates and the rate itself.
ROUNDING_TOLERANCE = 1e-14


class FeatureScale(NamedTuple):
    """A feature's index in the model input and its scaling statistics."""

    feature_name: str
    slot: int
    train_values: int | None
    center: float | None
    spread: float | None

    def scaled(self) -> Column:
        """Return (value - center) / spread, or null if the feature had no non-null training values."""
        if self.center is None:
            return F.expr("double(NULL)")
        return F.expr(
            f"(`{self.feature_name}` - double('{self.center}')) / double('{self.spread}')"
        )


Scaler = Sequence[FeatureScale]


def fit_scaler(train_df: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
    """Compute each feature's mean and standard deviation in one pass, ignoring nulls. Constants get spread 1."""
    agg_exprs = [
        agg_func("value") for agg_func in (F.count, F.avg, F.stddev_pop, F.min, F.max)
    ]
    scaler = [
        FeatureScale(name, slot, 0, None, None) for slot, name in enumerate(features)
    ]
    for slot, count, mean, stddev, min_value, max_value in (
        unpivot_by_slot(train_df, features).groupBy("slot").agg(*agg_exprs).collect()
    ):
        if count and math.isclose(min_value, max_value, rel_tol=ROUNDING_TOLERANCE):
            mean, stddev = min_value, 1.0
        scaler[slot] = FeatureScale(features[slot], slot, count, mean, stddev)
    return scaler


def require_features(df: DataFrame, features: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``df`` is missing any feature that a stored model expects."""
    missing_features = [name for name in features if name not in df.columns]
    if missing_features:
        raise ValueError(
            f"The stored feature order names {', '.join(missing_features)}, which the input does not have."
        )


def apply_scaler(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace each feature with its scaled value, preserving nulls."""
    require_features(df, [scale.feature_name for scale in scaler])
    return df.withColumns({scale.feature_name: scale.scaled() for scale in scaler})


def scaler_to_table(spark: SparkSession, scaler: Scaler) -> DataFrame:
    """Convert the scaler to a DataFrame with ``SCALER_SCHEMA``."""
    return create_small_dataframe(spark, scaler, SCALER_SCHEMA).coalesce(1)


def scaler_from_table(scaler_df: DataFrame) -> Scaler:
    """Load a scaler from its stored table, ordered by slot."""
    rows = (
        scaler_df.select(*FeatureScale._fields).orderBy("slot").take(MAX_FEATURES + 1)
    )
    if len(rows) > MAX_FEATURES:
        raise ValueError(f"A model may have {MAX_FEATURES} features at most.")
    return [FeatureScale(*row) for row in rows]
