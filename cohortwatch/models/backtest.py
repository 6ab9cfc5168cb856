"""Walk-forward backtesting of the logistic baseline: each quarter is scored by a model trained on all prior data."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.dates import format_quarter
from cohortwatch.functions.labels import predicted_class
from cohortwatch.functions.numbers import sigmoid
from cohortwatch.models.newton import fit_logistic_models
from cohortwatch.operators.metrics import compare_models
from cohortwatch.operators.rows import unpivot_by_slot
from cohortwatch.operators.scaling import ROUNDING_TOLERANCE
from cohortwatch.schema import DATE, FEATURES, LABEL
from cohortwatch.session import create_small_dataframe
from cohortwatch.sources.storage import materialize


class _Fold(NamedTuple):
    """A test quarter, identified by its start date in epoch days, and the scaler fitted on all earlier rows."""

    start: int
    train_rows: int
    center: np.ndarray
    spread: np.ndarray


def _build_folds(df: DataFrame, features: Sequence[str]) -> list[_Fold]:
    """Build a fold for each quarter whose prior rows have both classes, pooling quarterly moments from one pass."""
    agg_funcs = {
        "size": F.count,
        "mean": F.avg,
        "variance": F.var_pop,
        "low": F.min,
        "high": F.max,
    }
    # One row per calendar quarter and column; the label is slot 0.
    moments = (
        unpivot_by_slot(df, [LABEL, *features], "start")
        .groupBy("start", "slot")
        .agg(*(agg_func("value").alias(name) for name, agg_func in agg_funcs.items()))
        .toPandas()
    )
    by_quarter = [
        moments.pivot(index="start", columns="slot", values=name) for name in agg_funcs
    ]
    folds = []
    for start in by_quarter[0].index[1:]:
        counts, means, variances, mins, maxs = (
            table[table.index < start].to_numpy() for table in by_quarter
        )
        pooled_mean = np.average(means, axis=0, weights=counts)
        pooled_std = np.sqrt(
            np.average(variances + (means - pooled_mean) ** 2, axis=0, weights=counts)
        )
        is_constant = np.isclose(
            mins.min(axis=0), maxs.max(axis=0), rtol=ROUNDING_TOLERANCE, atol=0
        )
        if not is_constant[0]:
            pooled_std[is_constant] = 1
            folds.append(
                _Fold(
                    int(start), int(counts[:, 0].sum()), pooled_mean[1:], pooled_std[1:]
                )
            )
    return folds


def _fit_folds(df: DataFrame, folds: Sequence[_Fold], num_features: int) -> DataFrame:
    """Fit each fold's model and return its coefficients for unscaled features, at most one row per quarter."""

    def assign_train_rows(matrix: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for fold_idx, fold in enumerate(folds):
            train = matrix[matrix[:, 0] < fold.start, 1:]
            train[:, 1:] = (train[:, 1:] - fold.center) / fold.spread
            yield fold_idx, train

    fold_weights = (
        fit_logistic_models(df, assign_train_rows, len(folds), num_features)[0]
        if folds
        else []
    )
    models = []
    for fold, weights in zip(folds, fold_weights):
        slopes = weights[:-1] / fold.spread
        models.append(
            (
                fold.start,
                fold.train_rows,
                slopes.tolist(),
                float(weights[-1] - slopes @ fold.center),
            )
        )
    return create_small_dataframe(
        df.sparkSession,
        models,
        "start int, train_rows long, slopes array<double>, intercept double",
    )


def backtest_by_quarter(
    complete_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return test metrics per quarter, fitting scaler and model on earlier rows. Expects unscaled, complete rows."""
    df = materialize(
        complete_df.select(
            F.unix_date(F.trunc(DATE, "quarter")).alias("start"), LABEL, *features
        )
    )
    models_df = _fit_folds(df, _build_folds(df, features), len(features))
    margin = sum(
        (F.col(name) * F.col("slopes")[slot] for slot, name in enumerate(features)),
        F.col("intercept"),
    )
    scored_df = (
        df.join(F.broadcast(models_df), "start")
        .withColumn("probability", sigmoid(margin))
        .withColumn("prediction", predicted_class(F.col("probability")))
    )
    return compare_models(scored_df, ["start", "train_rows"]).select(
        format_quarter(F.date_from_unix_date("start")).alias("quarter"),
        "train_rows",
        F.col("cases").alias("test_rows"),
        "positives",
        "roc_auc",
        "rmse",
    )
