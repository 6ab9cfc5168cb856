"""Rolling history features: regional resistance rate and antibiotic usage per hospital.

Records are aggregated to one row per key and day before any window runs, so window partition size is bounded
by the number of days, regardless of key skew. A record's history is the window ending on its key's previous
observed day, however old, so the record's own day is always excluded.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortwatch.functions.dates import days_between
from cohortwatch.functions.labels import map_label
from cohortwatch.functions.numbers import fill_null, ratio
from cohortwatch.operators.lookup import WEIGHT_COLUMN, Lookup
from cohortwatch.operators.ordering import add_row_numbers
from cohortwatch.operators.rows import filter_non_null
from cohortwatch.schema import DATE, RATE_HISTORY, RATE_KEYS, USAGE_HISTORY, USAGE_KEYS
from cohortwatch.session import run_concurrently
from cohortwatch.sources.storage import materialize

WINDOW_DAYS = 30
ALL_DAYS_FILTER = "true"

Scope = Literal["group", "global"]


def daily_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date. Derived windows share one shuffle and sort."""
    return Window.partitionBy(*keys).orderBy(DATE)


def _aggregate_over_days(
    agg_sql: str, keys: Sequence[str], start_offset: int | str, end_offset: int
) -> Column:
    """Aggregate over the rows from ``start_offset`` to ``end_offset`` days back. This frame requires SQL."""
    partition = ", ".join(f"`{key}`" for key in keys)
    frame = f"RANGE BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING"
    return F.expr(f"{agg_sql} OVER (PARTITION BY {partition} ORDER BY {DATE} {frame})")


def rolling_mean(
    value_col: str, keys: Sequence[str], days: int = WINDOW_DAYS
) -> Column:
    """Return the unweighted mean over the trailing ``days``, including the current day and ignoring nulls."""
    return _aggregate_over_days(f"avg({value_col})", keys, days - 1, 0)


def rolling_sum(count_col: str, keys: Sequence[str], days: int = WINDOW_DAYS) -> Column:
    """Return the sum of a daily count over the trailing ``days``, including the current day.

    Spark recomputes a sliding frame for every row; subtracting two cumulative sums takes two updates per row.
    """
    running_total, total_before_window = (
        _aggregate_over_days(f"sum({count_col})", keys, "UNBOUNDED", offset)
        for offset in (0, days)
    )
    return running_total - fill_null(total_before_window)


def daily_rate(records: DataFrame, keys: Sequence[str] = RATE_KEYS) -> DataFrame:
    """Compute the record count, labelled count and mean label per key and day."""
    return (
        filter_non_null(records, *keys, DATE)
        .groupBy(*keys, DATE)
        .agg(
            F.count("*").alias(WEIGHT_COLUMN),
            F.count(map_label()).alias("labelled"),
            F.avg(map_label()).alias("daily_rate"),
        )
    )


def daily_count(
    records: DataFrame, keys: Sequence[str] = USAGE_KEYS, *extra_aggs: Column
) -> DataFrame:
    """Count records per key and day as ``daily_count``, along with any extra aggregates."""
    return (
        filter_non_null(records, *keys, DATE)
        .groupBy(*keys, DATE)
        .agg(F.count("*").alias("daily_count"), *extra_aggs)
    )


def lag_observation(
    daily: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    scope: Scope = "group",
) -> DataFrame:
    """Add the previous row's ``value_col`` as ``output_col``.

    With scope 'group', a key's first day gets null. With 'global', it gets the last value of the preceding key
    in sort order. This leaks future data from another group, so use it only for models trained that way.
    """
    if scope not in ("group", "global"):
        raise ValueError(f"The lag scope must be 'group' or 'global', not {scope!r}.")
    lagged = daily.withColumn(output_col, F.lag(value_col).over(daily_window(keys)))
    if scope == "group":
        return lagged

    adjacent_dates = {"_is_first": F.lag(DATE), "_is_last": F.lead(DATE)}
    flagged = materialize(
        lagged.withColumns(
            {
                flag: day.over(daily_window(keys)).isNull()
                for flag, day in adjacent_dates.items()
            }
        )
    )
    last_values = add_row_numbers(
        flagged.filter("_is_last").select(*keys, F.col(value_col).alias("_carried")),
        keys,
        "_place",
    )
    shifted = last_values.select((F.col("_place") + 1).alias("_place"), "_carried")
    previous_key_values = last_values.select(*keys, "_place").join(shifted, "_place")
    previous = F.when(F.col("_is_first"), F.col("_carried")).otherwise(
        F.col(output_col)
    )
    return flagged.join(previous_key_values, list(keys), "left").select(
        *daily.columns, previous.alias(output_col)
    )


def rate_series(
    records: DataFrame,
    keys: Sequence[str] = RATE_KEYS,
    days: int = WINDOW_DAYS,
    scope: Scope = "group",
) -> DataFrame:
    """Compute daily rates with ``rolling_rate`` (all days weighted equally) and ``prior_rate``."""
    rolling_rates = daily_rate(records, keys).withColumn(
        "rolling_rate", rolling_mean("daily_rate", keys, days)
    )
    return lag_observation(rolling_rates, keys, "rolling_rate", "prior_rate", scope)


def add_rolling_counts(
    daily: DataFrame,
    keys: Sequence[str] = USAGE_KEYS,
    days: int = WINDOW_DAYS,
    scope: Scope = "group",
) -> DataFrame:
    """Add ``rolling_count`` and ``prior_count`` to daily counts."""
    rolling_counts = daily.withColumn(
        "rolling_count", rolling_sum("daily_count", keys, days)
    )
    return lag_observation(rolling_counts, keys, "rolling_count", "prior_count", scope)


def usage_series(
    records: DataFrame,
    keys: Sequence[str] = USAGE_KEYS,
    days: int = WINDOW_DAYS,
    scope: Scope = "group",
) -> DataFrame:
    """Count prescriptions per key and day, and add ``rolling_count`` and ``prior_count``."""
    return add_rolling_counts(daily_count(records, keys), keys, days, scope)


def build_rate_lookup(
    records: DataFrame,
    keys: Sequence[str] = RATE_KEYS,
    days: int = WINDOW_DAYS,
    scope: Scope = "group",
) -> Lookup:
    """Build a prior rate lookup per key and day. The record-weighted mean uses the series to avoid a rescan."""
    series = rate_series(records, keys, days, scope).select(
        *keys, DATE, WEIGHT_COLUMN, "prior_rate"
    )
    rate = F.col("prior_rate")
    weight = F.col(WEIGHT_COLUMN)
    mean = ratio(F.sum(rate * weight), F.sum(F.when(rate.isNotNull(), weight)))
    return Lookup.build(series, [*keys, DATE], mean=mean)


def build_usage_lookup(
    records: DataFrame,
    keys: Sequence[str] = USAGE_KEYS,
    days: int = WINDOW_DAYS,
    scope: Scope = "group",
    on_days: Column | str = ALL_DAYS_FILTER,
) -> Lookup:
    """Build a lookup of the prior count and previous observed date per key and day.

    ``on_days`` is a date predicate that selects the days to look up. Earlier days still contribute to the counts.
    """
    daily = daily_count(records, keys).withColumn(
        "history_date", F.lag(DATE).over(daily_window(keys))
    )
    series = add_rolling_counts(daily, keys, days, scope).withColumnRenamed(
        "daily_count", WEIGHT_COLUMN
    )
    return Lookup.build(series.filter(on_days).drop("rolling_count"), [*keys, DATE])


def join_rate(records: DataFrame, rates: Lookup) -> DataFrame:
    """Join the rate history, imputing missing values with the record-weighted mean and setting ``was_filled``."""
    history_cols = {
        RATE_HISTORY: fill_null("prior_rate", rates.figures["mean"]),
        "was_filled": F.col("prior_rate").isNull(),
    }
    return rates.join(records).withColumns(history_cols).drop("prior_rate")


def join_usage(records: DataFrame, usage: Lookup) -> DataFrame:
    """Join the usage history (0 if missing) and its end date, ``history_date``."""
    return (
        usage.join(records)
        .withColumn(USAGE_HISTORY, fill_null("prior_count"))
        .drop("prior_count")
    )


def add_rate_history(
    records: DataFrame,
    keys: Sequence[str] = RATE_KEYS,
    days: int = WINDOW_DAYS,
    scope: Scope = "group",
) -> DataFrame:
    """Add the region's prior resistance rate to each record."""
    return join_rate(records, build_rate_lookup(records, keys, days, scope))


def add_usage_history(
    records: DataFrame,
    keys: Sequence[str] = USAGE_KEYS,
    days: int = WINDOW_DAYS,
    scope: Scope = "group",
) -> DataFrame:
    """Add the hospital's prior prescription count for the same antibiotic to each record."""
    return join_usage(records, build_usage_lookup(records, keys, days, scope))


def history_leakage(records: DataFrame) -> DataFrame:
    """Summarise cross-key leakage from the 'global' lag: affected records and leaked values per history feature.

    This measures how much future data from other groups reaches a model trained with that lag.
    """

    def summarise_leakage(
        feature: str,
        series: DataFrame,
        keys: Sequence[str],
        weight_col: str,
        prior_col: str,
    ) -> DataFrame:
        first_days = series.withColumn(
            "_place", F.row_number().over(daily_window(keys))
        ).filter("_place = 1")
        return filter_non_null(first_days, prior_col).agg(
            F.lit(feature).alias("feature_name"),
            F.count("*").alias("affected_keys"),
            fill_null(F.sum(weight_col)).alias("affected_records"),
            F.try_divide(
                F.sum(F.col(prior_col).cast("double") * F.col(weight_col)),
                F.sum(weight_col),
            ).alias("mean_value"),
            F.max(prior_col).cast("double").alias("max_value"),
        )

    rates, usage = run_concurrently(
        records.sparkSession,
        lambda: summarise_leakage(
            RATE_HISTORY,
            rate_series(records, scope="global"),
            RATE_KEYS,
            WEIGHT_COLUMN,
            "prior_rate",
        ),
        lambda: summarise_leakage(
            USAGE_HISTORY,
            usage_series(records, scope="global"),
            USAGE_KEYS,
            "daily_count",
            "prior_count",
        ),
    )
    return rates.unionByName(usage)


def stale_histories(records: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Summarise usage history staleness per hospital.

    A history ends on the hospital-antibiotic pair's previous observed day, so inactivity leaves it outdated. It is
    stale if it ended more than ``days`` before the record. Records with a null key or date are excluded.
    """
    gap, weight = F.col("_gap"), F.col("daily_count")
    daily = daily_count(records).withColumn(
        "_gap", days_between(F.lag(DATE).over(daily_window(USAGE_KEYS)), DATE)
    )
    return daily.groupBy("hospital_id").agg(
        F.sum(weight).alias("records"),
        F.sum(F.when(gap.isNull(), weight).otherwise(0)).alias("without_history"),
        F.sum(F.when(gap > days, weight).otherwise(0)).alias("stale"),
        F.try_divide(F.sum(gap * weight), F.sum(F.when(gap.isNotNull(), weight))).alias(
            "mean_age_days"
        ),
        F.max(gap).alias("max_age_days"),
    )


def build_as_of_lookup(
    records: DataFrame, series: DataFrame, keys: Sequence[str], value_col: str
) -> Lookup:
    """Build a lookup of the latest ``value_col`` in ``series`` strictly before each key and day in ``records``.

    Distinct lookup keys are unioned with the series, so the as-of join is a single window over at most
    two rows per key and day instead of a range join.
    """
    lookup_keys = records.groupBy(*keys, DATE).agg(F.count("*").alias(WEIGHT_COLUMN))
    # Wrap the value in a struct so ignorenulls does not skip a null observation and return an older value.
    observations = series.select(*keys, DATE, F.struct(value_col).alias("_answer"))
    # Lookup rows sort before same-day observations, which excludes those observations from the frame.
    as_of_window = (
        Window.partitionBy(*keys)
        .orderBy(DATE, F.asc_nulls_last(WEIGHT_COLUMN))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_values = (
        lookup_keys.unionByName(observations, allowMissingColumns=True)
        .select(
            *keys,
            DATE,
            WEIGHT_COLUMN,
            F.last("_answer", ignorenulls=True)
            .over(as_of_window)[value_col]
            .alias(value_col),
        )
        .filter(F.col(WEIGHT_COLUMN).isNotNull())
    )
    return Lookup.build(as_of_values, [*keys, DATE])
