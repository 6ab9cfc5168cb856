"""Batched training of L2-penalised logistic regressions: one per group, or one per backtest period.

MLlib fits one model at a time, in dozens of passes each. With so few features, Newton's method needs about
six passes, and one pass can aggregate the loss, gradient and Hessian of all the models. Each minimises the
sum of log losses plus half the sum of squared weights; the intercept, which comes last, is not penalised.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.models.batches import Sums, pack_blocks, tree_aggregate, to_matrix
from cohortwatch.operators.lookup import WEIGHT_COLUMN, Lookup
from cohortwatch.operators.rows import filter_non_null
from cohortwatch.schema import FEATURES, LABEL
from cohortwatch.session import cached, create_small_dataframe

MAX_PASSES = 200
TOLERANCE = 1e-9

MAX_ROWS_IN_ONE_TASK = 100_000
LARGE_GROUPS_PER_BATCH = 1_000

# Maps a matrix of rows to (model index, training rows) pairs. Each training row holds the
# label followed by the features.
Assignment = Callable[[np.ndarray], Iterable[tuple[int, np.ndarray]]]


def _compute_loss_terms(
    assignments: Iterable[tuple[int, np.ndarray]], weights: np.ndarray
) -> Sums:
    """Compute each model's log loss, gradient and Hessian on its assigned rows. ``weights`` has one row per model."""
    num_models, dim = weights.shape
    losses = np.zeros(num_models)
    gradients = np.zeros((num_models, dim))
    hessians = np.zeros((num_models, dim, dim))
    for model_idx, rows in assignments:
        labels = rows[:, 0]
        inputs = np.column_stack([rows[:, 1:], np.ones(len(rows))])
        margins = inputs @ weights[model_idx]
        softplus = np.logaddexp(0, margins)
        probabilities = np.exp(margins - softplus)
        losses[model_idx] += softplus.sum() - labels @ margins
        gradients[model_idx] += (probabilities - labels) @ inputs
        hessians[model_idx] += (inputs.T * (probabilities * np.exp(-softplus))) @ inputs
    return losses, gradients, hessians


def _minimise(
    evaluate: Callable[[np.ndarray], Sums], num_models: int, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's fitted weights and penalised loss. A Newton step that does not lower the loss is halved."""
    dim = num_features + 1
    penalty = np.append(np.ones(num_features), 0)
    best_weights = np.zeros((num_models, dim))
    step = np.zeros((num_models, dim))
    best_loss = np.full(num_models, np.inf)
    expected_gain = np.full(num_models, np.inf)
    for _ in range(MAX_PASSES):
        candidate = best_weights - step
        losses, gradients, hessians = evaluate(candidate)
        loss = losses + candidate**2 @ penalty / 2
        improved = loss < best_loss
        gradient = (gradients + candidate * penalty)[improved]
        hessian = hessians[improved] + np.diag(penalty + 1e-12)
        best_weights[improved], best_loss[improved] = (
            candidate[improved],
            loss[improved],
        )
        step[improved] = np.linalg.solve(hessian, gradient[:, :, None])[:, :, 0]
        expected_gain[improved] = (gradient * step[improved]).sum(axis=1)
        step[~improved] /= 2
        expected_gain[~improved] /= 2
        if (expected_gain <= TOLERANCE * best_loss).all():
            return best_weights, best_loss
    raise ArithmeticError(
        f"A logistic regression did not converge in {MAX_PASSES} passes."
    )


def fit_logistic_models(
    df: DataFrame, assign: Assignment, num_models: int, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit several models in shared passes over ``df`` without shuffling its rows. Return the weights and losses."""

    def evaluate(weights: np.ndarray) -> Sums:
        return tree_aggregate(
            blocks,
            lambda partition: _compute_loss_terms(
                chain.from_iterable(map(assign, partition)), weights
            ),
        )

    with cached(pack_blocks(df)) as blocks:
        return _minimise(evaluate, num_models, num_features)


def _group_by_first_column(matrix: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    sorted_rows = matrix[np.argsort(matrix[:, 0], kind="stable")]
    for group in np.split(sorted_rows, np.flatnonzero(np.diff(sorted_rows[:, 0])) + 1):
        yield int(group[0, 0]), group[:, 1:]


def fit_logistic_by_group(
    train_df: DataFrame, key: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Fit a model per string ``key`` with both classes, returning ``weights``, ``train_rows`` and mean ``objective``.

    Groups are counted first. Each small group is fitted in a single task, regardless of how many there are.
    Large groups are never collected: they are fitted together in distributed passes.
    """
    spark = train_df.sparkSession
    schema = f"{key} string, weights array<double>, train_rows long, objective double"
    counts_df = (
        filter_non_null(train_df, key)
        .groupBy(key)
        .agg(F.count("*").alias(WEIGHT_COLUMN), F.sum(LABEL).alias("positives"))
        .filter(F.col("positives").between(1, F.col(WEIGHT_COLUMN) - 1))
    )
    groups = Lookup.build(
        counts_df.select(
            key,
            WEIGHT_COLUMN,
            (F.col(WEIGHT_COLUMN) <= MAX_ROWS_IN_ONE_TASK).alias("is_small"),
        ),
        [key],
    )

    def fit_small_group(group: pa.Table) -> pa.Table:
        rows = to_matrix(group.select([LABEL, *features]).columns)
        weights, losses = _minimise(
            lambda candidate: _compute_loss_terms([(0, rows)], candidate),
            1,
            len(features),
        )
        columns = [group[key][:1], weights.tolist(), [len(rows)], losses / len(rows)]
        return pa.table(columns, names=[key, "weights", "train_rows", "objective"])

    def fit_large_groups(sizes: dict[str, int]) -> DataFrame:
        model_ids_df = create_small_dataframe(
            spark, enumerate(sizes), f"_model int, {key} string"
        )
        assigned_df = train_df.join(F.broadcast(model_ids_df), key).select(
            "_model", LABEL, *features
        )
        weights, losses = fit_logistic_models(
            assigned_df, _group_by_first_column, len(sizes), len(features)
        )
        objectives = losses / list(sizes.values())
        return create_small_dataframe(
            spark,
            zip(sizes, weights.tolist(), sizes.values(), objectives.tolist()),
            schema,
        )

    small_groups_df = (
        groups.join(train_df).filter("is_small").select(key, LABEL, *features)
    )
    large_groups = (
        groups.table.filter("NOT is_small").select(key, WEIGHT_COLUMN).toLocalIterator()
    )
    model_dfs = [
        fit_large_groups(dict(sizes))
        for sizes in batched(large_groups, LARGE_GROUPS_PER_BATCH)
    ]
    return reduce(
        DataFrame.unionByName,
        model_dfs,
        small_groups_df.groupBy(key).applyInArrow(fit_small_group, schema),
    )


def explode_weights(
    models_df: DataFrame, *keys: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Explode the weights of fitted logistic models into one row per term."""
    terms = F.inline(F.arrays_zip(F.lit([*features, "intercept"]), "weights"))
    return models_df.select(
        *keys, terms.alias("term", "weight"), "train_rows", "objective"
    )
