"""Check that logistic regression fits reach the same minimum loss as a single-node reference solver."""

import numpy as np
import pandas as pd
import pytest

from cohortwatch.models import batches
from cohortwatch.queries.features_sql import TRAINING_CTES, scaled
from cohortwatch.schema import FEATURES
from tests.brute_force import logistic_loss, logistic_weights
from tests.helpers import run_sql

TERMS = [*FEATURES, "intercept"]


def load_complete_rows(data_dir, select_sql):
    return (
        run_sql(f"WITH {TRAINING_CTES} {select_sql}", data_dir)
        .to_pandas()
        .dropna(subset=["label", *FEATURES])
    )


def assert_minimises_loss(fitted, train):
    matrix = train[list(FEATURES)].to_numpy()
    labels = train["label"].to_numpy()
    fitted_loss = logistic_loss(
        fitted.set_index("term")["weight"][TERMS].to_numpy(), matrix, labels
    )
    assert fitted_loss <= logistic_loss(
        logistic_weights(matrix, labels), matrix, labels
    ) * (1 + 1e-7)
    assert list(fitted["objective"]) == pytest.approx(
        [fitted_loss / len(train)] * len(TERMS)
    )
    assert set(fitted["train_rows"]) == {len(train)}


def test_tree_aggregate_sums_many_partitions_in_multiple_levels(spark, monkeypatch):
    monkeypatch.setattr(batches, "MAX_COLLECTED_SUMS", 2)
    df = spark.range(25, numPartitions=30)

    def count_and_sum(matrices):
        values = [value for matrix in matrices for value in matrix[:, 0]]
        return len(values), np.full(2, sum(values))

    count, total = batches.tree_aggregate(batches.pack_blocks(df), count_and_sum)
    assert (count, list(total)) == (25, [300, 300])
    assert (
        batches.tree_aggregate(batches.pack_blocks(df.limit(0)), count_and_sum)[0] == 0
    )
