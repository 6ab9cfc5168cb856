"""Streaming updates of the two history features, which callers send with their requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortwatch.functions.dates import shift_days
from cohortwatch.functions.labels import flag_equals, map_label
from cohortwatch.operators.history import WINDOW_DAYS
from cohortwatch.operators.lookup import WEIGHT_COLUMN, Lookup
from cohortwatch.operators.rows import filter_non_null
from cohortwatch.schema import (
    DATE,
    RATE_HISTORY,
    RATE_KEYS,
    STATUS,
    USAGE_HISTORY,
    USAGE_KEYS,
)
from cohortwatch.session import cached, run_concurrently
from cohortwatch.sources.buckets import BucketedTable
from cohortwatch.sources.storage import latest_version
from cohortwatch.streaming.sinks import fold_batches, state_table

KEYS = (*RATE_KEYS, *USAGE_KEYS)
INPUT_COLUMNS = (*KEYS, DATE, STATUS)
COUNT_COLUMNS = (WEIGHT_COLUMN, "labelled", "resistant")
DAYS_FIELD_DDL = f"days array<struct<{DATE}: date, {WEIGHT_COLUMN}: long, labelled: long, resistant: long>>"
USAGE_KEYS_DDL = "hospital_id string, antibiotic string"


def _state_tables(path: str) -> tuple[BucketedTable, BucketedTable, BucketedTable]:
    """Return the state tables: windowed regional rates, windowed hospital-antibiotic usage, and key combinations."""
    return (
        state_table(
            path,
            "rates",
            f"region string, {DAYS_FIELD_DDL}, rate_date date, {RATE_HISTORY} double",
            RATE_KEYS,
        ),
        state_table(
            path,
            "usage",
            f"{USAGE_KEYS_DDL}, {DAYS_FIELD_DDL}, usage_date date, {USAGE_HISTORY} long",
            USAGE_KEYS,
        ),
        state_table(path, "combinations", f"region string, {USAGE_KEYS_DDL}", KEYS),
    )


def _aggregate_latest_windows(
    counts_df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Collect the daily counts in each key's latest window into ``days`` and compute ``agg_exprs`` over them."""
    daily_df = (
        counts_df.repartition(*keys)
        .groupBy(*keys, DATE)
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    )
    with_latest_df = daily_df.withColumn(
        "_latest", F.max(DATE).over(Window.partitionBy(*keys))
    )
    in_window_df = with_latest_df.filter(
        F.col(DATE) > shift_days("_latest", -WINDOW_DAYS)
    )
    return in_window_df.groupBy(*keys).agg(
        F.collect_list(F.struct(DATE, *COUNT_COLUMNS)).alias("days"), *agg_exprs
    )


def history_feature_stream(
    treatments: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update both history features for each observed (region, hospital, antibiotic) combination.

    A key's latest date never decreases, so days outside its window can be safely evicted. This bounds the state
    to 30 days per key without a cutoff for late data. A global watermark cannot do this, because event time
    advances independently per key. Each batch is read once and rewrites only the buckets containing its keys.
    """
    rates_table, usage_table, combinations_table = _state_tables(path)

    def update_state(
        batch_df: DataFrame, previous_version: str | None, new_version: str
    ) -> None:
        spark = batch_df.sparkSession

        def update_history(
            table: BucketedTable, date_column: str, history_expr: Column
        ) -> None:
            incoming_df = (
                filter_non_null(daily_df, *table.keys)
                .groupBy(*table.keys, DATE)
                .sum(*COUNT_COLUMNS)
            )
            affected_buckets = table.part(spark, previous_version, daily_df)
            counts_df = affected_buckets.rows.select(
                *table.keys, F.inline("days")
            ).union(incoming_df)
            table.replace(
                affected_buckets,
                _aggregate_latest_windows(
                    counts_df, table.keys, F.max(DATE).alias(date_column), history_expr
                ),
                new_version,
            )

        def add_combinations() -> None:
            incoming_df = filter_non_null(daily_df, *KEYS).select(*KEYS)
            affected_buckets = combinations_table.part(
                spark, previous_version, incoming_df
            )
            combinations_table.replace(
                affected_buckets,
                affected_buckets.rows.union(incoming_df).distinct(),
                new_version,
            )

        count_exprs = F.count("*"), F.count(map_label()), F.sum(flag_equals())
        with cached(
            batch_df.groupBy(*KEYS, DATE)
            .agg(*count_exprs)
            .toDF(*KEYS, DATE, *COUNT_COLUMNS)
        ) as daily_df:
            run_concurrently(
                spark,
                lambda: update_history(
                    rates_table,
                    "rate_date",
                    F.avg(F.try_divide("resistant", "labelled")).alias(RATE_HISTORY),
                ),
                lambda: update_history(
                    usage_table, "usage_date", F.sum(WEIGHT_COLUMN).alias(USAGE_HISTORY)
                ),
                add_combinations,
            )

    return fold_batches(
        filter_non_null(treatments, DATE).select(*INPUT_COLUMNS),
        update_state,
        path,
        interval,
    )


def read_histories(spark: SparkSession, path: str) -> DataFrame:
    """Read the current history features."""
    version = latest_version(spark, path)
    rates_df, usage_df, combinations_df = (
        table.read(spark, version) for table in _state_tables(path)
    )
    weighted_df = rates_df.withColumn(
        WEIGHT_COLUMN,
        F.expr(f"aggregate(days.{WEIGHT_COLUMN}, 0L, (sum, n) -> sum + n)"),
    ).drop("days")
    joined_df = (
        Lookup.of(weighted_df, RATE_KEYS)
        .join(combinations_df, "hospital_id")
        .join(usage_df, list(USAGE_KEYS))
    )
    return joined_df.select(
        *KEYS, "rate_date", RATE_HISTORY, "usage_date", USAGE_HISTORY
    )
