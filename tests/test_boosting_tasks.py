"""Tests for repartitioning boosting input to reduce the number of tasks per pass."""

import numpy as np
import pytest

from cohortwatch.models import batches
from cohortwatch.plans.preparation import prepare_training
from tests.helpers import column


def test_repartitions_blocks_evenly_and_preserves_order(spark):
    repartitioned_rdd = batches.deal(spark.sparkContext.parallelize(range(12), 4), 3)
    assert repartitioned_rdd.glom().collect() == [
        [0, 5, 7, 9],
        [1, 3, 8, 10],
        [2, 4, 6, 11],
    ]
