"""Scalable row numbers and running totals.

An unpartitioned window, or one partitioned by a hot key, sorts its rows in a single task. These operators
instead split the data into similarly sized range partitions, compute within each, and add an offset from
the preceding ones. The sort key must be unique; aggregate ties first to avoid skewed partitions.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.numbers import fill_null
from cohortwatch.session import shuffle_partitions, create_small_dataframe
from cohortwatch.sources.storage import materialize

RANGE = "_range"
RANGES_PER_TASK = 4
MAX_QUANTILE_INTERVALS = 64


def assign_range_ids(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID as the ``RANGE`` column.

    Spark resamples the boundaries on each evaluation, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(RANGE, F.spark_partition_id())


def quantile_range_id(df: DataFrame, column: str) -> Column:
    """Return a range ID, non-decreasing in the numeric ``column``, that splits ``df`` into a few ranges per task.

    Requires one scan and no shuffle. If there are too few quantiles, each interval is split into equal-width buckets.
    """
    target_ranges = RANGES_PER_TASK * shuffle_partitions(df.sparkSession)
    num_intervals = min(target_ranges, MAX_QUANTILE_INTERVALS)
    buckets_per_interval = math.ceil(target_ranges / num_intervals)
    bounds = sorted(
        set(
            df.approxQuantile(
                column,
                [i / num_intervals for i in range(num_intervals + 1)],
                0.25 / num_intervals,
            )
        )
    )

    def binary_search_sql(low: int, high: int) -> str:
        if high - low == 1:
            return f"{low * (buckets_per_interval + 1)} + width_bucket(`{column}`, {bounds[low]}D, {bounds[high]}D, {buckets_per_interval})"
        middle = (low + high) // 2
        return f"if(`{column}` < {bounds[middle]}D, {binary_search_sql(low, middle)}, {binary_search_sql(middle, high)})"

    return F.expr(binary_search_sql(0, len(bounds) - 1) if len(bounds) > 1 else "0L")


def sum_preceding_ranges(column: str, keys: Sequence[str]) -> Column:
    """Sum ``column`` over the group's preceding ranges. Expects one row per group and range."""
    return F.sum(column).over(Window.partitionBy(*keys).orderBy(RANGE)) - F.col(column)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers ordered by ``order_by``, using one shuffle."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(
        ordered.withColumns(
            {RANGE: F.spark_partition_id(), output_col: F.monotonically_increasing_id()}
        )
    )
    # Collects one row per shuffle partition, regardless of data size.
    range_stats = sorted(
        partitioned.groupBy(RANGE).agg(F.count("*"), F.min(output_col)).collect()
    )
    starts = accumulate((size for _, size, _ in range_stats), initial=0)
    offsets = create_small_dataframe(
        df.sparkSession,
        [
            (range_id, start - min_id)
            for (range_id, _, min_id), start in zip(range_stats, starts)
        ],
        f"{RANGE} int, _shift long",
    )
    return partitioned.join(F.broadcast(offsets), RANGE).select(
        *df.columns, (F.col(output_col) + F.col("_shift")).alias(output_col)
    )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total, including the current row, for each named count in ``totals``.

    Groups are defined by ``keys``, which must not be null.
    """
    partitioned = materialize(assign_range_ids(df, [*keys, *order_by])).withColumns(
        dict(totals)
    )
    # Only a range's first group can start in an earlier range, so this has at most one row per shuffle partition.
    offsets = (
        partitioned.groupBy(*keys, RANGE)
        .agg(*(F.sum(name).alias(name) for name in totals))
        .select(
            *keys,
            RANGE,
            (
                F.min(RANGE).over(Window.partitionBy(*keys).orderBy(RANGE))
                < F.col(RANGE)
            ).alias("_continues"),
            F.struct(
                *(sum_preceding_ranges(name, keys).alias(name) for name in totals)
            ).alias("_carried"),
        )
        .filter("_continues")
    )
    running_window = (
        Window.partitionBy(*keys, RANGE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumns(
            {name: F.sum(name).over(running_window) for name in totals}
        )
        .join(F.broadcast(offsets), [*keys, RANGE], "left")
        .select(
            *df.columns,
            *(
                (F.col(name) + fill_null(f"_carried.{name}")).alias(name)
                for name in totals
            ),
        )
    )
