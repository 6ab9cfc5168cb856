"""Check tree scoring and Shapley values against brute-force reference implementations."""

import random

import numpy as np
import pytest

from cohortwatch.models import trees as tree_models
from cohortwatch.models.trees import TreeEnsemble, collect_nodes
from cohortwatch.session import create_small_dataframe
from tests.brute_force import random_tree, tree_values
from tests.helpers import column, make_dataframe

FEATURE_NAMES = [*"abcdefg", "untested"]


def sample_grid_matrix(rng, row_count):
    return np.array(
        [
            rng.choices([-1.5, -1, -0.5, 0, 0.25, 0.5, 1, np.nan], k=len(FEATURE_NAMES))
            for _ in range(row_count)
        ]
    )


def matrix_to_dataframe(spark, matrix):
    rows = [
        (i, *(None if np.isnan(value) else value for value in row))
        for i, row in enumerate(matrix.tolist())
    ]
    return create_small_dataframe(
        spark,
        rows,
        ", ".join(["record_id long", *(f"{name} double" for name in FEATURE_NAMES)]),
    )


def test_margins_match_reference_traversal_at_any_tree_depth(spark):
    rng = random.Random(1)
    trees = [
        random_tree(rng, FEATURE_NAMES[:-1], depth, stop=0) for depth in (0, 1, 6, 8, 3)
    ]
    matrix = sample_grid_matrix(rng, 1500)
    scored = TreeEnsemble.from_nodes(trees, FEATURE_NAMES).score(
        matrix_to_dataframe(spark, matrix).coalesce(1)
    )
    assert column(scored, "margin") == pytest.approx(
        tree_values(trees, FEATURE_NAMES, matrix).sum(axis=1), abs=1e-12
    )


def test_learning_curve_adds_one_tree_per_round(spark):
    rng = random.Random(2)
    trees = [random_tree(rng, FEATURE_NAMES[:-1], depth, stop=0) for depth in (2, 7, 4)]
    matrix = sample_grid_matrix(rng, 200)
    labels = np.arange(200)[:, None] % 2
    probabilities = 1 / (
        1 + np.exp(-tree_values(trees, FEATURE_NAMES, matrix).cumsum(axis=1))
    )
    df = matrix_to_dataframe(spark, matrix).selectExpr("*", "record_id % 2 AS label")
    model = TreeEnsemble.from_nodes(trees, FEATURE_NAMES)

    curve = model.learning_curve(df)
    losses = -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean(
        axis=0
    )
    assert column(curve, "log_loss", "rounds") == pytest.approx(losses)
    assert column(curve, "accuracy", "rounds") == pytest.approx(
        ((probabilities > 0.5) == labels).mean(axis=0)
    )
    assert model.learning_curve(df.limit(0)).isEmpty()


def test_invalid_models_are_rejected(spark, monkeypatch):
    tree = random_tree(random.Random(4), ["a"], 2, stop=0)
    with pytest.raises(ValueError, match="tests a"):
        TreeEnsemble.from_nodes([tree], ["b"])
    with pytest.raises(ValueError, match="no trees"):
        TreeEnsemble.from_nodes([], ["b"])
    monkeypatch.setattr(tree_models, "MAX_NODES_PER_TREE", 5)
    with pytest.raises(ValueError, match="at most"):
        collect_nodes(
            make_dataframe(spark, "served_trees", [{"tree_id": 1, "nodes": tree}])
        )
