"""Data quality checks for model inputs: missing values per hospital and drift from the stored statistics."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.dates import month_label
from cohortwatch.functions.labels import map_label
from cohortwatch.functions.numbers import nan_to_null
from cohortwatch.functions.text import category_text
from cohortwatch.operators.rows import unpivot_by_slot, slot_name, filter_non_null
from cohortwatch.schema import CATEGORIES, DATE


def missing_value_profile(records: DataFrame) -> DataFrame:
    """Count missing values per hospital, both those that are imputed and those that exclude a record from training."""
    missing_conditions = {
        "missing_age": nan_to_null("age").isNull(),
        "missing_dosage": nan_to_null("dosage_mg").isNull(),
        "missing_duration": nan_to_null("duration_days").isNull(),
        "missing_date": F.col(DATE).isNull(),
        "missing_category": reduce(or_, (F.col(name).isNull() for name in CATEGORIES)),
        "unlabelled": map_label().isNull(),
    }
    is_usable = ~(
        missing_conditions["unlabelled"]
        | missing_conditions["missing_duration"]
        | missing_conditions["missing_date"]
    )
    return records.groupBy(category_text("hospital_id").alias("hospital_id")).agg(
        F.count("*").alias("records"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in missing_conditions.items()
        ),
        F.count_if(is_usable).alias("usable"),
    )


def feature_drift(scaled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the monthly mean and standard deviation of each scaled feature; 0 and 1 indicate no drift."""
    with_month = filter_non_null(scaled, DATE).withColumn(
        "month_start", F.trunc(DATE, "month")
    )
    summary = (
        unpivot_by_slot(with_month, features, "month_start")
        .groupBy("month_start", "slot")
        .agg(
            F.count("value").alias("present"),
            F.count_if(F.isnull("value")).alias("missing"),
            F.avg("value").alias("scaled_mean"),
            F.stddev_pop("value").alias("scaled_deviation"),
        )
    )
    key_cols = month_label("month_start").alias("month_label"), slot_name(
        features
    ).alias("feature_name")
    return summary.select(*key_cols, *summary.columns[2:])
