"""Readers for input tables, stored as Parquet files or folders named ``<table>.parquet`` in one data folder."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.schema import TABLES
from cohortwatch.session import create_small_dataframe
from cohortwatch.sources.storage import MissingInputError, exists, create_scratch_folder

MIN_REPLAY_FILE_ROWS = 4_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read an input table with its declared schema. If ``missing_ok`` is set, treat a missing table as empty."""
    path = table_path(data_dir, name)
    if exists(spark, path):
        return spark.read.schema(TABLES[name]).parquet(path)
    if missing_ok:
        return create_small_dataframe(spark, [], TABLES[name])
    raise MissingInputError(f"The {name} table is absent: there is nothing at {path}.")


def read_folder_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, with the declared schema of table ``name``."""
    return (
        spark.readStream.schema(TABLES[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = 3,
) -> DataFrame:
    """Replay ``columns`` of a stored table as a stream of about ``num_batches`` micro-batches, e.g. for a backfill.

    A table with enough files is streamed in place. Otherwise it is first split into more files in a scratch folder.
    """
    df = read_table(spark, data_dir, name).select(*columns)
    folder = table_path(data_dir, name)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        row_count = df.count()
        files_per_batch = min(
            spark.sparkContext.defaultParallelism,
            row_count // num_batches // MIN_REPLAY_FILE_ROWS,
        )
        rows_per_file = math.ceil(row_count / (num_batches * max(files_per_batch, 1)))
        folder = f"{create_scratch_folder(spark)}/{name}"
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        num_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return read_folder_stream(
        spark, folder, name, max(math.ceil(num_files / num_batches), 1)
    ).select(*columns)
