"""Resistance metrics and alerts per segment: one segment per region, plus 'All' for every record.

Records are pre-aggregated by region and day, so only the counts are replicated into 'All' or processed by
window functions. Each alert window ends on its segment's latest date rather than the current date, so the
alert for 'All' is not a sum of the regional ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.dates import days_between, month_label, shift_days
from cohortwatch.functions.labels import alert_level, flag_equals
from cohortwatch.functions.numbers import fill_null, percentage
from cohortwatch.functions.text import alert_message, count_text, format_percent
from cohortwatch.operators.history import WINDOW_DAYS, rolling_sum
from cohortwatch.operators.lookup import WEIGHT_COLUMN, Lookup
from cohortwatch.operators.ordering import add_row_numbers
from cohortwatch.operators.rows import filter_non_null
from cohortwatch.schema import DATE, RECORD_ID
from cohortwatch.session import shuffle_partitions
from cohortwatch.sources.storage import materialize

ALL_SEGMENT = "All"
SEGMENT = "segment"
STRAIN_ANTIBIOTIC_KEYS = ("bacterial_strain", "antibiotic")

# 2^14 registers give a standard error of 0.8%.
PATIENT_SKETCH_BITS = 14

MAX_GRID_SLICES = 256


def filter_segment(
    df: DataFrame, segment: str | None = None, column: str = "region"
) -> DataFrame:
    """Filter to one segment, or return all rows if ``segment`` is None or 'All'."""
    return df if segment in (None, ALL_SEGMENT) else df.filter(F.col(column) == segment)


def explode_segments(df: DataFrame) -> DataFrame:
    """Emit each row for the 'All' segment, and again for its region unless that is null or 'All'."""
    all_segment = F.array(F.lit(ALL_SEGMENT))
    segments = F.when(
        F.col("region") != ALL_SEGMENT, F.array_append(all_segment, F.col("region"))
    ).otherwise(all_segment)
    return df.withColumn(SEGMENT, F.explode(segments))


def count_cases(records: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``total`` and ``resistant`` records per key."""
    return records.groupBy(*keys).agg(
        F.count("*").alias("total"), F.sum(flag_equals()).alias("resistant")
    )


def sum_case_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up case counts to the given grouping keys."""
    return counts.groupBy(*keys).agg(
        F.sum("total").alias("total"), F.sum("resistant").alias("resistant")
    )


def roll_up_to_segments(daily_region_counts: DataFrame) -> DataFrame:
    """Roll up daily case counts from regions to segments."""
    return sum_case_counts(explode_segments(daily_region_counts), SEGMENT, DATE)


def count_daily_cases(records: DataFrame) -> DataFrame:
    """Count cases per segment and day. Undated records are grouped under a null date."""
    return roll_up_to_segments(count_cases(records, "region", DATE))


def with_resistance_rate(counts: DataFrame) -> DataFrame:
    """Add ``resistant_pct`` to case counts, defaulting to 0 when there are no cases."""
    return counts.withColumn(
        "resistant_pct", fill_null(percentage("resistant", "total"), 0.0)
    )


def _with_alert(counts: DataFrame) -> DataFrame:
    recent_pct = percentage("recent_resistant", "recent_total")
    return counts.withColumns(
        {"recent_pct": recent_pct, "alert_level": alert_level(recent_pct)}
    )


def kpi_summary(
    daily: DataFrame, key: str = SEGMENT, days: int = WINDOW_DAYS
) -> DataFrame:
    """Summarize daily case counts per key: all-time metrics, metrics for its last ``days`` days, and alert level."""
    with_latest_df = daily.withColumn(
        "latest_date", F.max(DATE).over(Window.partitionBy(key))
    )
    is_recent = F.col(DATE) > shift_days("latest_date", -days)
    counts = with_latest_df.groupBy(key, "latest_date").agg(
        F.sum("total").alias("total"),
        F.sum("resistant").alias("resistant"),
        F.sum(F.when(is_recent, F.col("total")).otherwise(0)).alias("recent_total"),
        F.sum(F.when(is_recent, F.col("resistant")).otherwise(0)).alias(
            "recent_resistant"
        ),
    )
    columns = (
        key,
        "total",
        "resistant",
        "resistant_pct",
        "latest_date",
        "recent_total",
        "recent_resistant",
    )
    return _with_alert(with_resistance_rate(counts).select(*columns))


def recent_rate(
    daily: DataFrame, key: str = SEGMENT, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the recent resistance rate and current alert for each key with dated case counts."""
    return kpi_summary(filter_non_null(daily, DATE), key, days).drop(
        "total", "resistant", "resistant_pct"
    )


def surveillance_report(daily: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Return KPIs and the current alert per segment. 'All' is included even if the input is empty."""
    placeholder_df = daily.sparkSession.sql(
        f"SELECT '{ALL_SEGMENT}' AS {SEGMENT}, 0L AS total, 0L AS resistant"
    )
    return kpi_summary(
        daily.unionByName(placeholder_df, allowMissingColumns=True), SEGMENT, days
    )


def format_kpis(report: DataFrame) -> DataFrame:
    """Format a surveillance report as display text."""
    recent_text = format_percent("recent_resistant", "recent_total")
    return report.select(
        SEGMENT,
        count_text("total").alias("total_text"),
        count_text("resistant").alias("resistant_text"),
        format_percent("resistant", "total").alias("rate_text"),
        alert_message(F.col("alert_level"), recent_text).alias("alert_message"),
    )


def monthly_trend(daily: DataFrame) -> DataFrame:
    """Compute the record-weighted resistance rate per segment and month. Months without records are omitted."""
    return with_resistance_rate(
        sum_case_counts(
            filter_non_null(daily, DATE),
            SEGMENT,
            month_label(DATE).alias("month_label"),
        )
    )


def alert_history(
    daily: DataFrame, key: str = SEGMENT, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute each key's alert as of every date on which it has records."""
    return _with_alert(
        filter_non_null(daily, key, DATE).select(
            key,
            DATE,
            rolling_sum("total", [key], days).alias("recent_total"),
            rolling_sum("resistant", [key], days).alias("recent_resistant"),
        )
    )


def _build_dense_grid(cells: DataFrame, row_axis: str, column_axis: str) -> DataFrame:
    """Build the Cartesian product of the distinct ``row_axis`` and ``column_axis`` values in each segment.

    The grid is far larger than its two axes, so the join key is salted to spread each segment across partitions.
    """
    num_salts = min(shuffle_partitions(cells.sparkSession), MAX_GRID_SLICES)
    row_values, column_values = (
        cells.select(SEGMENT, axis).distinct() for axis in (row_axis, column_axis)
    )
    salted_df = row_values.withColumn(
        "_slice", F.pmod(F.hash(row_axis), F.lit(num_salts))
    ).repartition(num_salts, SEGMENT, "_slice")
    replicated_df = column_values.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df, [SEGMENT, "_slice"]).drop("_slice")


def rate_crosstab(
    records: DataFrame, axes: Sequence[str] = STRAIN_ANTIBIOTIC_KEYS
) -> DataFrame:
    """Compute resistance rates over each segment's full strain-by-antibiotic grid, using 0 for empty cells."""
    region_counts = count_cases(filter_non_null(records, *axes), "region", *axes)
    cells = materialize(
        sum_case_counts(explode_segments(region_counts), SEGMENT, *axes)
    )
    grid = _build_dense_grid(cells, *axes).join(cells, [SEGMENT, *axes], "left")
    return with_resistance_rate(grid.fillna(0, ["total"])).drop("resistant")


def rate_heatmap(
    crosstab: DataFrame,
    segment: str = ALL_SEGMENT,
    axes: Sequence[str] = STRAIN_ANTIBIOTIC_KEYS,
) -> DataFrame:
    """Pivot one segment's crosstab for display, with one column per antibiotic.

    Spark raises an error if the number of pivot values exceeds ``spark.sql.pivotMaxValues``.
    """
    row_axis, column_axis = axes
    return (
        crosstab.filter(F.col(SEGMENT) == segment)
        .groupBy(row_axis)
        .pivot(column_axis)
        .agg(F.max("resistant_pct"))
    )


def distinct_values(records: DataFrame, column: str = "region") -> DataFrame:
    """Return distinct non-null values with their first record, numbered from 1 in order of first occurrence."""
    first_record = F.min(F.struct(F.col(DATE).isNull(), DATE, RECORD_ID))
    first_occurrences = (
        filter_non_null(records, column)
        .groupBy(column, DATE)
        .agg(F.min(RECORD_ID).alias(RECORD_ID))
        .groupBy(column)
        .agg(
            first_record[DATE].alias("first_date"),
            first_record[RECORD_ID].alias("first_record_id"),
        )
    )
    numbered_df = add_row_numbers(
        first_occurrences,
        [F.asc_nulls_last("first_date"), "first_record_id"],
        "list_position",
    )
    return numbered_df.withColumn(
        "list_position", (F.col("list_position") + 1).cast("int")
    )


def filter_recent(records: DataFrame, key: str, days: int = WINDOW_DAYS) -> DataFrame:
    """Filter to the ``days`` days ending on each key's latest date, and add the offset from it as ``days_back``."""
    latest_dates = (
        filter_non_null(records, key, DATE)
        .groupBy(key)
        .agg(F.max(DATE).alias("_latest"), F.count("*").alias(WEIGHT_COLUMN))
    )
    latest_lookup = Lookup.build(
        latest_dates, [key], earliest=F.min(F.unix_date("_latest"))
    )
    # This lower bound holds for every key, so it can be pushed down to skip older files.
    lower_bound = shift_days(
        F.date_from_unix_date(F.lit(latest_lookup.figures["earliest"])), -days
    )
    return (
        latest_lookup.join(records.filter(F.col(DATE) > lower_bound))
        .withColumn("days_back", days_between(DATE, "_latest"))
        .filter(F.col("days_back") < days)
        .drop("_latest")
    )


def estimate_distinct_patients(records: DataFrame) -> DataFrame:
    """Count prescriptions exactly and estimate distinct patients (total and resistant) per segment and year.

    Regional HyperLogLog sketches are merged for 'All', so a patient seen in two regions is counted once.
    """
    # Hash the ID because sketches ignore empty strings.
    patient_hash = F.when(F.col("patient_id").isNotNull(), F.xxhash64("patient_id"))
    sketch_inputs = {
        "patients": patient_hash,
        "resistant_patients": F.when(flag_equals() == 1, patient_hash),
    }
    region_sketches = (
        filter_non_null(records, DATE)
        .groupBy("region", F.year(DATE).alias("year"))
        .agg(
            F.count("*").alias("prescriptions"),
            *(
                F.hll_sketch_agg(value, PATIENT_SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    return (
        explode_segments(region_sketches)
        .groupBy(SEGMENT, "year")
        .agg(
            F.sum("prescriptions").alias("prescriptions"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )
