"""Save and load artifacts shared between jobs: splits, fitted preprocessing state, models and releases.

These functions operate within a single version folder; see ``storage.publish``.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.models.classifiers import MODEL_KINDS
from cohortwatch.models.trees import Nodes, TreeEnsemble, collect_nodes
from cohortwatch.operators.encoding import VOCABULARY_SCHEMA, Vocabulary
from cohortwatch.operators.features import REGION_NAME, Preprocessor
from cohortwatch.operators.lookup import WEIGHT_COLUMN
from cohortwatch.operators.scaling import (
    SCALER_SCHEMA,
    Scaler,
    scaler_from_table,
    scaler_to_table,
)
from cohortwatch.operators.scoring import Release
from cohortwatch.schema import CATEGORIES, DATE, FEATURES, LABEL, RECORD_ID, TABLES
from cohortwatch.session import run_concurrently, create_small_dataframe
from cohortwatch.sources.storage import MissingInputError, exists, write_table
from cohortwatch.sources.tables import read_table, table_path

SPLIT_COLUMNS = {
    RECORD_ID: "long",
    "split": "string",
    LABEL: "int",
    DATE: "date",
    REGION_NAME: "string",
}
SPLIT_COLUMNS |= dict.fromkeys(FEATURES, "double")


def _require_artifact_path(spark: SparkSession, folder: str, name: str) -> str:
    if not exists(spark, f"{folder}/{name}"):
        raise MissingInputError(f"There is no stored {name} in {folder}.")
    return f"{folder}/{name}"


def save_splits(prepared_df: DataFrame, folder: str) -> None:
    """Save scaled features and labels, partitioned by split."""
    write_table(prepared_df.select(*SPLIT_COLUMNS), f"{folder}/splits", ["split"])


def load_splits(
    spark: SparkSession, folder: str, split: str | None = None
) -> DataFrame:
    """Load both splits, or only the partition for ``split`` if given."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in SPLIT_COLUMNS.items()
    )
    df = (
        spark.read.schema(schema)
        .parquet(_require_artifact_path(spark, folder, "splits"))
        .select(*SPLIT_COLUMNS)
    )
    return df.filter(F.col("split") == split) if split else df


def save_vocabulary(vocabulary_df: DataFrame, folder: str) -> DataFrame:
    """Save a vocabulary table and return a DataFrame backed by the written files."""
    return write_table(vocabulary_df, f"{folder}/vocabulary")


def save_scaler(spark: SparkSession, scaler: Scaler, folder: str) -> DataFrame:
    """Save the scaler statistics and feature order, and return a DataFrame backed by the written files."""
    return write_table(scaler_to_table(spark, scaler), f"{folder}/scaler")


def save_preprocessor(
    spark: SparkSession, preprocessor: Preprocessor, folder: str
) -> None:
    """Save vocabularies, scaler statistics and feature order."""
    run_concurrently(
        spark,
        lambda: save_vocabulary(preprocessor.vocabulary.table, folder),
        lambda: save_scaler(spark, preprocessor.scaler, folder),
    )


def _build_validated_preprocessor(
    vocabulary_df: DataFrame, scaler_df: DataFrame
) -> Preprocessor:
    vocabulary, scaler = run_concurrently(
        scaler_df.sparkSession,
        lambda: Vocabulary.of(vocabulary_df),
        lambda: scaler_from_table(scaler_df),
    )
    preprocessor = Preprocessor(vocabulary, scaler)
    missing = [name for name in FEATURES if name not in preprocessor.features]
    missing += [
        f"the categories of {name}"
        for name in CATEGORIES
        if name not in vocabulary.columns
    ]
    if missing:
        raise MissingInputError(
            f"The stored preprocessing state lacks {', '.join(missing)}."
        )
    return preprocessor


def load_preprocessor(spark: SparkSession, folder: str) -> Preprocessor:
    """Load saved preprocessing state and validate that it covers every feature."""
    return _build_validated_preprocessor(
        spark.read.schema(VOCABULARY_SCHEMA).parquet(
            _require_artifact_path(spark, folder, "vocabulary")
        ),
        spark.read.schema(SCALER_SCHEMA).parquet(
            _require_artifact_path(spark, folder, "scaler")
        ),
    )


def save_models(models: Mapping[str, Transformer], folder: str) -> None:
    """Save each model to a subfolder named after it."""
    for name, model in models.items():
        model.save(f"{folder}/{name}")


def load_model(spark: SparkSession, folder: str, name: str) -> Transformer:
    """Load a saved model, raising ``MissingInputError`` if it does not exist."""
    return MODEL_KINDS[name].load(_require_artifact_path(spark, folder, name))


def load_models(
    spark: SparkSession, folder: str, names: Sequence[str] = tuple(MODEL_KINDS)
) -> dict[str, Transformer]:
    """Load the named models concurrently."""
    return dict(
        zip(
            names,
            run_concurrently(
                spark, *(partial(load_model, spark, folder, name) for name in names)
            ),
        )
    )


def save_release(
    spark: SparkSession, preprocessor: Preprocessor, trees: list[Nodes], folder: str
) -> None:
    """Save a boosted model's trees together with the preprocessing state used to train them."""
    trees_df = create_small_dataframe(
        spark, enumerate(trees), TABLES["served_trees"]
    ).coalesce(1)
    run_concurrently(
        spark,
        lambda: save_preprocessor(spark, preprocessor, folder),
        lambda: write_table(trees_df, f"{folder}/trees"),
    )


def _build_release(
    spark: SparkSession, preprocessor_loader: partial, trees_df: DataFrame
) -> Release:
    preprocessor, nodes = run_concurrently(
        spark, preprocessor_loader, lambda: collect_nodes(trees_df)
    )
    return Release(preprocessor, TreeEnsemble.from_nodes(nodes, preprocessor.features))


def load_release(spark: SparkSession, folder: str) -> Release:
    """Load a saved release."""
    trees_df = spark.read.schema(TABLES["served_trees"]).parquet(
        _require_artifact_path(spark, folder, "trees")
    )
    return _build_release(spark, partial(load_preprocessor, spark, folder), trees_df)


def is_deployed(spark: SparkSession, data_dir: str) -> bool:
    """Return whether both deployed model tables exist in ``data_dir``."""
    return all(
        exists(spark, table_path(data_dir, name))
        for name in ("served_features", "served_trees")
    )


def load_deployed_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deployed model's category lists as a vocabulary table."""
    return read_table(spark, data_dir, "served_features").select(
        F.col("feature_name").alias("column_name"),
        F.posexplode("categories").alias("code", "category"),
        F.lit(1).cast("long").alias(WEIGHT_COLUMN),
    )


def deployed_preprocessor(spark: SparkSession, data_dir: str) -> Preprocessor:
    """Load the deployed model's preprocessing state from the ``served_features`` table."""
    scaler_df = read_table(spark, data_dir, "served_features").withColumn(
        "train_values", F.lit(None)
    )
    return _build_validated_preprocessor(
        load_deployed_vocabulary(spark, data_dir), scaler_df
    )


def deployed_release(spark: SparkSession, data_dir: str) -> Release:
    """Load the deployed model from the ``served_features`` and ``served_trees`` tables."""
    trees_df = read_table(spark, data_dir, "served_trees")
    return _build_release(
        spark, partial(deployed_preprocessor, spark, data_dir), trees_df
    )
