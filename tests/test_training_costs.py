"""Tests for how much data training passes collect to the driver and how much they recompute."""

import pickle
from functools import reduce

import numpy as np
import pytest
from pyspark import RDD

from cohortwatch.models import batches


def test_large_partial_sums_are_merged_before_collecting_to_driver(spark, monkeypatch):
    collected, original_collect = [], RDD.collect

    def spy_collect(rdd):
        collected.append(original_collect(rdd))
        return collected[-1]

    monkeypatch.setattr(RDD, "collect", spy_collect)
    # The floating-point sum of these values depends on the order of addition.
    values = [1e16, 1.0, -1e16, 1.0] * 3
    blocks = spark.sparkContext.parallelize(values, len(values))
    (total,) = batches.tree_aggregate(
        blocks, lambda partition: (np.full(20_000, sum(partition, 0.0)),)
    )
    assert set(total) == {np.cumsum(values)[-1]}
    assert len(pickle.dumps(collected)) < 1.1 * total.nbytes


@pytest.mark.parametrize(
    ("partitions", "width"),
    [(0, 1), (1, 1), (3, 1), (3, 20_000), (40, 1), (40, 20_000)],
)
def test_aggregator_applies_finaliser_to_total_of_all_partitions(
    spark, partitions, width
):
    sc = spark.sparkContext
    blocks = sc.parallelize(range(30), partitions) if partitions else sc.emptyRDD()
    aggregator = batches.Aggregator(
        lambda partition: (np.full(width, sum(partition, 0.0)),),
        lambda total: (total[0].max(),),
    )
    assert batches.tree_aggregate(blocks, aggregator) == (435 if partitions else 0,)
