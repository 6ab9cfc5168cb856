"""Tests for the ordering, ranking and join operators that avoid single-task bottlenecks."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from cohortwatch.operators import ranks
from cohortwatch.operators.lookup import WEIGHT_COLUMN, Lookup
from cohortwatch.operators.ordering import add_row_numbers, add_running_totals
from cohortwatch.session import create_small_dataframe
from tests.helpers import assert_same_rows, column, physical_plan


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_consecutive_across_range_partitions(spark):
    values = random.Random(1).sample(range(-(10**12), 10**12), 3000)
    numbered = add_row_numbers(
        create_small_dataframe(spark, zip(values), "value long"),
        [F.desc("value")],
        "place",
    )
    assert column(numbered, "place", F.desc("value")) == list(range(3000))


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_reset_per_group_and_span_range_partitions(spark):
    group_sizes = {"a": 3, "hot": 2000, "m": 1, "z": 500}
    df = create_small_dataframe(
        spark,
        [(key, i) for key, size in group_sizes.items() for i in range(size)],
        "key string, at long",
    )
    totals = add_running_totals(df, ["key"], ["at"], {"total": F.col("at") % 7})
    expected = [
        total
        for size in group_sizes.values()
        for total in accumulate(i % 7 for i in range(size))
    ]
    assert column(totals, "total", ["key", "at"]) == expected


@pytest.mark.parametrize("count", [1, 2, 1001, 1002])
def test_medians_are_exact_for_any_distribution(spark, monkeypatch, count):
    monkeypatch.setattr(ranks, "BUCKETS_PER_PASS", 40)
    rng = random.Random(count)
    columns = {
        "wide": [
            rng.gauss(0, 1) * 10.0 ** rng.randint(-300, 300) for _ in range(count)
        ],
        "packed": [-1 - rng.random() * 1e-12 for _ in range(count)],
        "tied": [rng.choice([-0.0, 0.0, 5e-324, 2.0]) for _ in range(count)],
        "empty": [None] * count,
    }
    df = create_small_dataframe(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    expected = {
        name: statistics.median(values)
        for name, values in columns.items()
        if name != "empty"
    }
    assert ranks.compute_exact_medians(df) == expected | {"empty": None}


@pytest.mark.parametrize("row_count", [None, 103])
def test_order_statistics_distinguish_integers_beyond_double_precision(
    spark, row_count
):
    values = [-(2**63), 0, *range(2**62, 2**62 + 100), 2**63 - 1]
    positions = [0, 1, 2, 50, 101, 102]
    actual = ranks.compute_order_statistics(
        create_small_dataframe(spark, zip(values), "id long"),
        lambda _: positions,
        row_count,
    )
    assert actual == {"id": [values[position] for position in positions]}


@pytest.fixture
def skewed(spark):
    """Return skewed records (one third hot key, one third null key) and a lookup that is missing some keys."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, F.col("id").cast("string")
    )
    records = spark.range(9000).select(F.col("id").alias("record_id"), key.alias("key"))
    matched_records = records.filter("key NOT LIKE '%7'")
    lookup_df = matched_records.groupBy("key").agg(
        F.count("*").alias(WEIGHT_COLUMN), F.min("record_id").alias("value")
    )
    return records, Lookup.build(lookup_df, ["key"])


def test_small_lookup_uses_broadcast_join(skewed):
    records, lookup = skewed
    joined = lookup.join(records)
    assert "BroadcastHashJoin" in physical_plan(joined)
    assert_same_rows(
        joined,
        records.join(lookup.table, "key", "left").select("record_id", "key", "value"),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("task_bytes", "strategy"), [(10**6, "ShuffledHashJoin"), (10**3, "SortMergeJoin")]
)
def test_large_lookup_salts_hot_and_null_keys_and_preserves_rows(
    skewed, monkeypatch, task_bytes, strategy
):
    monkeypatch.setattr(
        "cohortwatch.operators.lookup.MAX_HASHED_BYTES_PER_TASK", task_bytes
    )
    records, lookup = skewed
    joined = lookup.join(records)
    assert strategy in physical_plan(joined)
    assert_same_rows(
        joined,
        records.join(lookup.table, "key", "left").select("record_id", "key", "value"),
    )
    partition_sizes = (
        joined.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.count("value"))
    )
    assert max(size for _, size, _ in partition_sizes.collect()) < 9000 / 4
