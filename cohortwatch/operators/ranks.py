"""Exact order statistics without sorting.

Spark's exact ``median`` collects all distinct values of a column in one task. Here each pass builds a
histogram with a bounded number of buckets, and the next pass refines only the bucket containing the
target rank. Low-cardinality columns, such as age, need one pass; others need two to four.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS_PER_PASS = 65_536
BUCKETS_PER_DOUBLING = 128
SMALLEST_EXPONENT = -1075


@dataclass(frozen=True)
class _ValueRange:
    """A range of ``size`` column values from ``low`` to ``high`` inclusive, or the whole column if unbounded."""

    column: str
    size: int | None = None
    low: float | None = None
    high: float | None = None

    def bucket(self, num_buckets: int) -> str:
        """Return SQL for a bucket ID that is non-decreasing in the value and null outside the range."""
        value = f"`{self.column}`"
        is_small = self.size is not None and self.size <= num_buckets
        if self.low is not None:
            low, high = (
                f"{bound}{'D' if isinstance(bound, float) else 'L'}"
                for bound in (self.low, self.high)
            )
            offset = f"({value} - {low})"
            bucket_id = (
                offset
                if is_small
                else f"rint({offset} / ({high} - {low}) * {num_buckets})"
            )
            return (
                f"if({value} >= {low} AND {value} <= {high}, double({bucket_id}), NULL)"
            )
        if is_small:
            return f"double({value})"
        magnitude = f"rint((log2(abs(double({value}))) - {SMALLEST_EXPONENT}) * {BUCKETS_PER_DOUBLING})"
        return f"if({value} = 0, 0, signum({value}) * {magnitude})"


@dataclass(frozen=True)
class _Histogram:
    """The non-empty buckets of one value range, sorted by value."""

    column: str
    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def narrow(self, rank: int) -> tuple[_ValueRange, int]:
        """Return the bucket containing ``rank`` and the relative rank within it."""
        cumulative_counts = np.cumsum(self.sizes)
        index = np.searchsorted(cumulative_counts, rank, side="right")
        value_range = _ValueRange(
            self.column,
            int(self.sizes[index]),
            self.lows[index].item(),
            self.highs[index].item(),
        )
        return value_range, rank - int(cumulative_counts[index]) + value_range.size


def _compute_histograms(
    df: DataFrame, value_ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, _Histogram]:
    """Compute histograms for all value ranges in one pass."""
    num_buckets = max(BUCKETS_PER_PASS // len(value_ranges), 2)
    stack_args = ", ".join(
        f"{i}, {value_range.bucket(num_buckets)}, `{value_range.column}`"
        for i, value_range in enumerate(value_ranges)
    )
    bucket_stats = (
        df.selectExpr(
            f"stack({len(value_ranges)}, {stack_args}) AS (span, bucket, value)"
        )
        .filter("bucket IS NOT NULL")
        .groupBy("span", "bucket")
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .toArrow()
        .sort_by("low")
    )
    range_ids, *stat_arrays = (
        bucket_stats[name].to_numpy() for name in ("span", "size", "low", "high")
    )
    return {
        value_range: _Histogram(
            value_range.column, *(array[range_ids == i] for array in stat_arrays)
        )
        for i, value_range in enumerate(value_ranges)
    }


def compute_order_statistics(
    df: DataFrame,
    ranks_fn: Callable[[int], Sequence[int]],
    row_count: int | None = None,
) -> dict[str, list]:
    """Return each column's values at the zero-based ranks ``ranks_fn(n)`` among its n non-null values.

    The columns must be all doubles without NaN, or all integers. A column with no values yields an empty
    list. Passing a known ``row_count`` can save a pass.
    """
    initial_histograms = _compute_histograms(
        df, [_ValueRange(column, row_count) for column in df.columns]
    )
    searches = {
        (value_range.column, i): histogram.narrow(rank)
        for value_range, histogram in initial_histograms.items()
        if histogram.sizes.size
        for i, rank in enumerate(ranks_fn(int(histogram.sizes.sum())))
    }

    def needs_refinement(value_range: _ValueRange, rank: int) -> bool:
        return value_range.low != value_range.high and 0 < rank < value_range.size - 1

    while pending := {
        key: search for key, search in searches.items() if needs_refinement(*search)
    }:
        histograms = _compute_histograms(
            df, list(dict.fromkeys(value_range for value_range, _ in pending.values()))
        )
        searches |= {
            key: histograms[value_range].narrow(rank)
            for key, (value_range, rank) in pending.items()
        }

    results = {column: [] for column in df.columns}
    for (column, _), (value_range, rank) in searches.items():
        results[column].append(value_range.high if rank else value_range.low)
    return results


def compute_exact_medians(df: DataFrame) -> dict[str, float | None]:
    """Return each column's median, averaging the middle two values for an even count, or None if it has no values."""
    middle_values = compute_order_statistics(
        df, lambda count: sorted({(count - 1) // 2, count // 2})
    )
    return {
        column: fmean(values) if values else None
        for column, values in middle_values.items()
    }
