"""Treatment CSV I/O: lossless export, header-based column mapping, and raw line reads for validated ingestion."""

import csv
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortwatch.functions.numbers import nan_to_null
from cohortwatch.operators.lookup import WEIGHT_COLUMN, Lookup
from cohortwatch.operators.ordering import add_running_totals
from cohortwatch.schema import CSV_COLUMNS, RECORD_ID, TABLES, TREATMENT_COLUMNS
from cohortwatch.session import create_small_dataframe
from cohortwatch.sources.storage import MissingInputError, exists, materialize

HEADER_NAMES = {name.lower(): name for name in ("Record_ID", *CSV_COLUMNS)}

# An explicit line separator prevents carriage returns inside values from being parsed as line endings.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain newlines, so files are not splittable and each is read by a single task.
MAX_FILE_ROWS = 2_000_000

SOURCE_RECORD_ID = "given_id"
FILE_PATH = "_metadata.file_path"
BYTE_ORDER_MARK = "\ufeff"


def write_csv(df: DataFrame, folder: str, order_by: Sequence[Column | str]) -> None:
    """Write CSV files with headers to a new folder, globally sorted when read in file name order.

    Nulls, NaNs and empty strings are all written as empty fields.
    """
    sorted_df = df.orderBy(*order_by).select(
        *(
            (nan_to_null(name) if data_type == "double" else F.col(name)).alias(
                HEADER_NAMES.get(name, name)
            )
            for name, data_type in df.dtypes
        )
    )
    sorted_df.write.options(
        **CSV_DIALECT, emptyValue="", maxRecordsPerFile=MAX_FILE_ROWS
    ).csv(folder)


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one metadata row per non-empty file at ``path``, without reading file contents."""
    if not exists(spark, path):
        raise MissingInputError(f"There are no CSV files at {path}.")
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(F.col(FILE_PATH).alias("file"), "length", "modificationTime")


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes whenever a file at ``path`` is added, removed or modified."""
    return f"files-{(_list_files(spark, path).agg(F.bit_xor(F.xxhash64('*'))).first()[0] or 0) % 2**64:016x}"


def group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group the files at ``path`` by header line, preserving the trailing carriage return in CRLF files.

    The header is the first line containing ``patient_id`` (case-insensitive), or an empty string if there is none.
    """
    files_df = _list_files(spark, path)
    lines_df = spark.read.text(path, lineSep="\n").filter(
        "_metadata.file_block_start = 0 AND value RLIKE '(?i)patient_id'"
    )
    indexed_df = lines_df.select(
        F.col(FILE_PATH).alias("file"),
        "value",
        F.monotonically_increasing_id().alias("place"),
    )
    headers_df = files_df.join(
        indexed_df.groupBy("file").agg(F.min_by("value", "place").alias("header")),
        "file",
        "left",
    )
    # Collects only one path per file, comparable to the file index Spark already keeps to plan a scan.
    return dict(
        headers_df.groupBy(F.coalesce("header", F.lit("")))
        .agg(F.collect_list("file"))
        .collect()
    )


def _read_files_with_header(
    spark: SparkSession, path: str, header: str, files: Sequence[str]
) -> DataFrame:
    """Read the files that share ``header``, including each record's file path and source record ID."""
    column_names = [
        name.strip().lower()
        for name in next(csv.reader([header.removeprefix(BYTE_ORDER_MARK)]), [])
    ]
    if missing_or_duplicate := [
        name for name in CSV_COLUMNS if column_names.count(name.lower()) != 1
    ]:
        raise ValueError(
            f"The header of {files[0]} does not name {', '.join(missing_or_duplicate)} exactly once."
        )
    schema = TABLES["treatments"]
    fields = [
        schema[name] if name in schema.names else StructField(f"_{i}", StringType())
        for i, name in enumerate(column_names)
    ]
    dialect = CSV_DIALECT | {"lineSep": "\r\n" if header.endswith("\r") else "\n"}
    df = (
        spark.read.schema(StructType(fields))
        .options(**dialect, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
    source_id = (
        F.col(RECORD_ID) if RECORD_ID in column_names else F.lit(None).cast("long")
    )
    # This filter is pushed down to the file listing, so files with other headers are never opened.
    filtered_df = df.filter(F.col(FILE_PATH).isin(files))
    return filtered_df.select(
        F.col(FILE_PATH).alias("_file"),
        source_id.alias(SOURCE_RECORD_ID),
        *TREATMENT_COLUMNS,
    )


def _find_unused_id_range_start(df: DataFrame, num_ids: int) -> int:
    """Return the start of the highest unused ID range that fits ``num_ids`` IDs, or 1 if there are no source IDs."""
    # Collects at most 1,024 rows: the min and max ID for each value of the top 10 bits.
    id_bounds = (
        df.groupBy(F.shiftright(SOURCE_RECORD_ID, 54))
        .agg(F.min(SOURCE_RECORD_ID), F.max(SOURCE_RECORD_ID))
        .dropna()
        .collect()
    )
    used_ranges = [
        (-(2**63) - 1,) * 2,
        *(sorted(row[1:] for row in id_bounds) or [(0, 0)]),
        (2**63,) * 2,
    ]
    gap_starts = [
        high + 1
        for (_, high), (low, _) in pairwise(used_ranges)
        if low - high > num_ids
    ]
    if not gap_starts:
        raise ValueError(
            "The given record ids leave no room to number the records that have none."
        )
    return gap_starts[-1]


def _with_record_ids(df: DataFrame) -> DataFrame:
    """Preserve source record IDs and assign unused IDs to the remaining records, in file name and line order."""
    materialized_df = materialize(
        df.withColumn("_arrival", F.monotonically_increasing_id())
    )
    # Reserve IDs only for files with at least one missing source ID.
    reserved_count = F.when(
        F.count(SOURCE_RECORD_ID) < F.count("*"), F.count("*")
    ).otherwise(0)
    file_stats_df = materialized_df.groupBy("_file").agg(
        F.count("*").alias(WEIGHT_COLUMN),
        reserved_count.alias("_reserved"),
        F.max("_arrival").alias("_last_arrival"),
    )
    lookup = Lookup.build(
        add_running_totals(
            file_stats_df, [], ["_file"], {"_through": F.col("_reserved")}
        ),
        ["_file"],
    )
    offset = F.col("_through") - 1 - (F.col("_last_arrival") - F.col("_arrival"))
    generated_id = (
        F.lit(_find_unused_id_range_start(materialized_df, lookup.size.records))
        + offset
    )
    return lookup.join(materialized_df, "_arrival").withColumn(
        RECORD_ID, F.coalesce(SOURCE_RECORD_ID, generated_id)
    )


def read_csv(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """Read CSV files with headers as a treatment table, keeping each record's source ID in ``given_id``.

    Columns are matched by name against each file's header, ignoring order and case. Extra columns are dropped.
    LF and CRLF line endings are supported, and ``Record_ID`` is optional. Values that cannot be parsed as their
    column's type raise an error. If ``missing_ok`` is set, a missing path returns an empty DataFrame.
    """
    files_by_header = (
        {}
        if missing_ok and not exists(spark, path)
        else group_files_by_header(spark, path)
    )
    if files_by_header:
        df = _with_record_ids(
            reduce(
                DataFrame.union,
                (
                    _read_files_with_header(spark, path, *group)
                    for group in files_by_header.items()
                ),
            )
        )
    else:
        df = create_small_dataframe(spark, [], TABLES["treatments"]).withColumn(
            SOURCE_RECORD_ID, F.col(RECORD_ID)
        )
    return df.select(RECORD_ID, SOURCE_RECORD_ID, *TREATMENT_COLUMNS)


def read_exported_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read treatments exported by ``write_csv`` in a single pass, failing on any header mismatch."""
    strict_options = {"multiLine": True, "mode": "FAILFAST", "enforceSchema": False}
    return (
        spark.read.schema(TABLES["treatments"])
        .options(**CSV_DIALECT, **strict_options)
        .csv(folder)
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as a ``treatment_lines`` table, assigning line IDs in file name and line number order.

    Files are read in blocks. IDs come from running totals of per-block line counts, which avoids sorting the lines.
    """
    if not exists(spark, path):
        raise MissingInputError(f"There are no CSV files at {path}.")
    lines_df = materialize(
        spark.read.text(path).select(
            F.col(FILE_PATH).alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_arrival"),
            F.col("value").alias("line_text"),
        )
    )
    block_keys = ["file_name", "_block"]
    blocks_df = lines_df.groupBy(*block_keys).agg(
        F.count("*").alias(WEIGHT_COLUMN), F.max("_arrival").alias("_last_arrival")
    )
    blocks_df = add_running_totals(
        blocks_df, ["file_name"], ["_block"], {"_last_no": F.col(WEIGHT_COLUMN)}
    )
    blocks_df = add_running_totals(
        blocks_df, [], block_keys, {"_last_id": F.col(WEIGHT_COLUMN)}
    )
    offset_from_end = F.col("_last_arrival") - F.col("_arrival")
    return (
        Lookup.build(blocks_df, block_keys)
        .join(lines_df, "_arrival")
        .withColumns(
            {
                "line_id": F.col("_last_id") - offset_from_end,
                "line_no": F.col("_last_no") - offset_from_end,
            }
        )
        .select(*TABLES["treatment_lines"].names)
    )
