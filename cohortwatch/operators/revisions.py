"""Upserts of treatment records and incremental updates to derived tables.

A record's latest version has the greatest ``updated_at``, with ties broken by the greatest ``delivery_id``; any
delivery supersedes an initially stored row. This is a total order, so duplicate and out-of-order deliveries
do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.dates import month_label
from cohortwatch.functions.labels import flag_equals
from cohortwatch.operators.history import add_rolling_counts
from cohortwatch.operators.rows import filter_non_null
from cohortwatch.operators.surveillance import (
    SEGMENT,
    sum_case_counts,
    explode_segments,
    with_resistance_rate,
)
from cohortwatch.schema import DATE, RECORD_ID, USAGE_KEYS

VERSION_COLUMNS = ("updated_at", "delivery_id")
SERIES_KEYS = (*USAGE_KEYS, DATE)
SERIES_COUNT_COLUMNS = ("daily_count", "rolling_count", "prior_count")


def with_initial_version(records: DataFrame) -> DataFrame:
    """Add null version columns to stored records, so any delivery supersedes them."""
    return records.withColumns(
        {
            "updated_at": F.lit(None).cast("timestamp_ntz"),
            "delivery_id": F.lit(None).cast("long"),
        }
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each record's latest version. Partial aggregation deduplicates versions before the shuffle."""
    payload = F.struct(*versions.drop(RECORD_ID).columns)
    latest = versions.groupBy(RECORD_ID).agg(
        F.max_by(payload, F.struct(*VERSION_COLUMNS)).alias("_winner")
    )
    return latest.select(RECORD_ID, "_winner.*")


def find_revisions(existing: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each record's latest delivery if it is newer than every ``existing`` version.

    The ``previous`` struct holds the replaced version, or null for a new record. Only existing versions of
    delivered records are shuffled, provided the delivered IDs are small enough for Spark to broadcast.
    """
    affected = existing.join(
        deliveries.select(RECORD_ID).distinct(), RECORD_ID, "left_semi"
    )
    current = get_latest_versions(affected).select(
        RECORD_ID, F.struct("*").alias("previous")
    )
    is_newer = F.struct(*VERSION_COLUMNS) > F.struct(
        *(f"previous.{name}" for name in VERSION_COLUMNS)
    )
    return (
        get_latest_versions(deliveries)
        .join(current, RECORD_ID, "left")
        .filter(F.col("previous").isNull() | is_newer)
    )


def to_signed_records(revisions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Expand each revision into its new version (``sign`` 1) and a retraction of any previous one (``sign`` -1)."""
    addition = F.struct(*columns, F.lit(1).alias("sign"))
    retraction = F.struct(
        *(f"previous.{name}" for name in columns), F.lit(-1).alias("sign")
    )
    versions = F.when(F.col("previous").isNull(), F.array(addition)).otherwise(
        F.array(addition, retraction)
    )
    return revisions.select(F.inline(versions))


def apply_trend_deltas(trend: DataFrame, signed_records: DataFrame) -> DataFrame:
    """Apply additions and retractions to a monthly trend, dropping months with no remaining records."""
    deltas = (
        filter_non_null(signed_records, DATE)
        .groupBy("region", month_label(DATE).alias("month_label"))
        .agg(
            F.sum("sign").alias("total"),
            F.sum(F.col("sign") * flag_equals()).alias("resistant"),
        )
    )
    combined = trend.drop("resistant_pct").unionByName(
        explode_segments(deltas).drop("region")
    )
    return with_resistance_rate(
        sum_case_counts(combined, SEGMENT, "month_label").filter("total > 0")
    )


def compute_usage_changes(series: DataFrame, signed_records: DataFrame) -> DataFrame:
    """Return the rows to insert, update and delete in a usage series after applying additions and retractions.

    Rolling counts are recomputed only for affected hospital-antibiotic pairs, from their stored daily counts.
    """
    deltas = filter_non_null(signed_records, *SERIES_KEYS).select(
        *SERIES_KEYS, F.col("sign").alias("daily_count")
    )
    affected = series.join(
        deltas.select(*USAGE_KEYS).distinct(), list(USAGE_KEYS), "left_semi"
    )
    old_cols = {name: f"_old_{name}" for name in SERIES_COUNT_COLUMNS}
    daily = (
        affected.select(
            *SERIES_KEYS,
            "daily_count",
            *(F.col(name).alias(old_col) for name, old_col in old_cols.items()),
        )
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum("daily_count").alias("daily_count"),
            *(F.max(old_col).alias(old_col) for old_col in old_cols.values()),
        )
    )
    # Put days with no remaining records in a separate window partition, so the lag for other days skips them.
    rolling_counts = add_rolling_counts(
        daily.withColumn("_remains", F.col("daily_count") > 0),
        [*USAGE_KEYS, "_remains"],
    )
    counts = [
        F.when(F.col("_remains"), F.col(name)).alias(name)
        for name in SERIES_COUNT_COLUMNS
    ]
    change_type = (
        F.when(~F.col("_remains"), "deleted")
        .when(F.col(old_cols["daily_count"]).isNull(), "inserted")
        .otherwise("updated")
    )
    has_changed = F.array(*counts) != F.array(*old_cols.values())
    return rolling_counts.filter(has_changed).select(
        *SERIES_KEYS, change_type.alias("change"), *counts
    )
